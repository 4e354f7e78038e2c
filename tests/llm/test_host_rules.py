import duckdb
import numpy as np
import pytest

from ratewright.llm import jobs, jobs_sql
from ratewright.llm.host_rules import (
    COUNT_COLUMNS,
    apply_host_rules,
    extract_host,
    evaluate_hosts,
    strip_markup,
)
from ratewright.sources.tables import create_small_table, table_path
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    EDGE_CASE_TEXTS,
    prose,
    read_rows,
    run_duckdb_query,
    add_conflicting_columns,
    split_words,
    write_corpus,
)
from tests.support import assert_same_rows, to_sorted_rows

SCHEMA = "doc_id long, text string, source string"


def reference_text_counts(text):
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    trigram_starts = {}
    for start in range(len(words) - 2):
        trigram_starts.setdefault(tuple(words[start : start + 3]), []).append(start)
    repeated_positions = {
        pos + i
        for starts in trigram_starts.values()
        if starts[1:]
        for pos in starts
        for i in range(3)
    }
    n_symbols = sum(character in "#*$%&|<>" for character in text or "")
    return (
        len(words),
        len("".join(words)),
        n_symbols,
        len(lines) - len(set(lines)),
        len(repeated_positions),
    )


def make_counts_df(spark, hosts):
    """Build text counts for ``n_docs`` documents per host; the first ``n_failed`` are too short."""
    rows = [
        (host, 10 if i < n_failed else 100, 500, 0, 0, 0)
        for host, (n_docs, n_failed) in hosts.items()
        for i in range(n_docs)
    ]
    return create_small_table(
        spark, rows, ", ".join(["host string", *(f"{c} long" for c in COUNT_COLUMNS)])
    )


def test_returns_text_counts_for_every_edge_case_row(spark):
    docs = add_conflicting_columns(
        create_small_table(spark, [(*row, None) for row in EDGE_CASE_ROWS], SCHEMA)
    )
    expected = []
    for doc_id, text in EDGE_CASE_ROWS:
        counts = reference_text_counts(text)
        failed = counts[0] < 50 or 2 * counts[4] > counts[0]
        expected.append((doc_id, *counts, failed, not failed, None, None, False))
    assert_same_rows(apply_host_rules(docs), expected)
    assert apply_host_rules(docs.limit(0)).isEmpty()


def test_document_exactly_at_thresholds_passes(spark):
    half_repeated = " ".join(["again"] * 25 + [f"w{i}" for i in range(25)])
    texts = [half_repeated, f"again {half_repeated}", " ".join(map(str, range(49)))]
    docs = create_small_table(
        spark, [(i, text, None) for i, text in enumerate(texts)], SCHEMA
    )
    actual = apply_host_rules(docs).select("doc_id", "kept")
    assert to_sorted_rows(actual) == [(0, True), (1, False), (2, False)]


def test_rejects_clean_pages_of_spam_hosts_but_tolerates_isolated_failures(spark):
    pages = {f"good{i}": [prose(i)] * 28 + ["short"] * 2 for i in range(10)}
    pages |= {
        "farm": [prose(0)] * 10 + ["buy " * 90] * 190,
        "small": [prose(0), "short", "short"],
    }
    rows = [(0, text, host) for host, texts in pages.items() for text in texts]

    clean_pages = apply_host_rules(create_small_table(spark, rows, SCHEMA)).where(
        "NOT base_failed"
    )

    kept_by_host = dict(clean_pages.select("host", "kept").distinct().collect())
    assert kept_by_host == {host: host != "farm" for host in pages}


def test_recovers_beta_prior_from_simulated_hosts(spark):
    rng = np.random.default_rng(0)
    sizes = rng.integers(5, 60, 600)
    failures = rng.binomial(sizes, rng.beta(2, 8, len(sizes)))
    hosts = {
        str(i): counts
        for i, counts in enumerate(zip(sizes.tolist(), failures.tolist()))
    }

    host_stats = evaluate_hosts(make_counts_df(spark, hosts)).toPandas()

    posterior_mean = (host_stats.n_failed + 2) / (host_stats.n_docs + 10)
    assert list(host_stats.host_failure_rate) == pytest.approx(
        list(posterior_mean), abs=0.02
    )
    assert (host_stats.n_short == host_stats.n_failed).all()


@pytest.mark.parametrize(
    ("hosts", "rate"),
    [
        ({"a": (4, 1)}, 0.25),
        ({"a": (2, 0), "b": (3, 0)}, 0),
        ({"a": (1, 0), "b": (1, 1)}, 0.5),
    ],
    ids=["one host", "no failure", "single pages"],
)
def test_uses_global_failure_rate_without_between_host_variance(spark, hosts, rate):
    rates = evaluate_hosts(make_counts_df(spark, hosts)).toPandas().host_failure_rate
    assert list(rates) == pytest.approx([rate] * len(hosts), abs=0.001)


def test_extracts_hosts_from_urls(spark):
    urls = [
        "https://WWW.Example.com:80/a?b",
        "http://m.x.example.org./#top",
        "not a url",
        None,
    ]
    hosts = (
        create_small_table(spark, zip(urls), "url string")
        .select(extract_host("url"))
        .collect()
    )
    assert hosts == [("example.com",), ("x.example.org",), (None,), (None,)]


def test_host_rule_verdicts_job_matches_reference_sql(spark, small_dir, tmp_path):
    sample = read_rows(small_dir, "documents").itertuples(index=False)
    edge_cases = [
        (-1 - i, text, None, "odd" if i % 5 else None, None)
        for i, text in enumerate(EDGE_CASE_TEXTS)
    ]
    data_dir = write_corpus(tmp_path, documents=[*sample, *edge_cases])
    with duckdb.connect() as connection:
        connection.read_parquet(table_path(data_dir, "documents")).create_view(
            "documents"
        )
        expected = connection.sql(jobs_sql.HOST_RULE_VERDICTS).to_arrow_table()

    actual = jobs.host_rule_verdicts(spark, data_dir).toArrow()

    assert actual.schema.names == expected.schema.names
    assert actual.schema.types == expected.schema.types
    assert_same_rows(actual, expected)


def test_strips_html_markup(spark):
    # Synthetic pages; some are intentionally malformed.
    expected_by_html = {
        '<!DOCTYPE html><SCRIPT>t = "</p>"</SCRIPT><p class="a">one</p>t<b>w</b>o': "\none\ntwo",
        "a<!-- <p>b</p> -->c<style>p {}</style><!-- never closed": "ac",
        "1 < 2 &amp;&amp; &lt;p&gt; &amp;lt;": "1 < 2 && <p> &lt;",
        "<a " * 50_000: "<a " * 50_000,
        "": "",
        None: None,
    }
    actual = create_small_table(spark, zip(expected_by_html), "html string").select(
        "html", strip_markup("html")
    )
    assert dict(actual.collect()) == expected_by_html


def test_page_host_verdicts_job_rejects_clean_pages_of_spam_domain(
    spark, small_dir, tmp_path
):
    # The spam domain and the pages without a valid URL are synthetic.
    host_variants = "www.farm.example", "M.Farm.example:8080", "farm.example"
    texts = enumerate([*map(prose, range(10)), *["buy now " * 50] * 70], start=1)
    spam_pages = [
        (-i, f"https://{host_variants[i % 3]}/{i}", f"<p>{text}</p>")
        for i, text in texts
    ]
    edge_cases = [
        (-101, None, prose(1)),
        (-102, "not a url", None),
        (-103, "http://new.example", ""),
    ]
    sample = list(read_rows(small_dir, "pages").itertuples(index=False))
    data_dir = write_corpus(tmp_path, pages=[*sample, *spam_pages, *edge_cases])

    actual = jobs.page_host_verdicts(spark, data_dir).toArrow()

    assert_same_rows(
        actual, run_duckdb_query(data_dir, "pages", jobs_sql.PAGE_HOST_VERDICTS)
    )
    pages = actual.to_pandas().set_index("page_id")
    rejected_by_host = pages[~pages.base_failed & ~pages.kept]
    assert set(rejected_by_host.index[rejected_by_host.host == "farm.example"]) == set(
        range(-10, 0)
    )
    failed = pages.base_failed | (10 * pages.n_symbols > pages.word_chars)
    assert (failed.groupby(pages.host).mean()[rejected_by_host.host] > 0.5).all()
    assert list(pages.kept[[-101, -102, -103]]) == [True, False, False]
