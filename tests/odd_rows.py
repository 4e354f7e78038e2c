"""Edge-case rows for every table. All data is synthetic, including the malformed lines."""

from datetime import datetime, timedelta

NAN, INF = float("nan"), float("inf")
WIDE_USER, WIDE_MOVIE = 2**52 + 1, 2**52 + 3
FIRST_ID = 10**9

# This local time does not exist in the test session's time zone (daylight saving gap).
DST_GAP_TS = datetime(2024, 3, 10, 2, 30, 0, 999_999)
REQUEST_TS = datetime(2024, 3, 9, 2, 30, 0, 999_999)
ONE_MICROSECOND = timedelta(microseconds=1)

RATINGS = [
    (None, None, None, None),
    (None, None, None, None),
    (None, 9001, 3.0, 1),
    (9001, None, 3.0, 1),
    *[
        (9001, 9001, rating, 1)
        for rating in (None, NAN, NAN, INF, -INF, 0.0, 0.49, 5.01)
    ],
    # Duplicate (user, movie) pairs with tied, null, millisecond and pre-epoch timestamps.
    *[
        (9002, 9002, r, ts)
        for r, ts in [(1.0, 5), (4.0, 5), (5.0, None), (2.0, -1), (3.3, 2)]
    ],
    (9002, 9003, 2.0, 1_600_000_000_000),
    (9002, 9003, 4.5, 2**62),
    (9003, 9003, 0.5, None),
    (9003, 9003, 1.5, None),
    (9003, 9002, 4.0, 4_102_444_799),
    (9003, 9004, 4.0, 4_102_444_800),
    (WIDE_USER, WIDE_MOVIE, 5.0, 1_609_459_199),
    (-7, -7, 0.5, 1_609_459_200),
    (0, 0, 2.5, 0),
    # Two movies with colliding short titles and one with a null title, all rated enough to be popular.
    *[(13, 9005, 4.0, 1_500_000_000)] * 1500,
    *[(14, 9006, 0.5 + i % 10 / 2, 1_400_000_000 + i) for i in range(900)],
    *[(15 + i % 2, 9007, 3.0, 1_300_000_000) for i in range(700)],
]

HOLDOUT_RATINGS = [
    (None, 9002, 3.0, 1),
    (9002, 9002, NAN, 1),
    *[(9002, 9003, 4.0, None)] * 3,
    (9002, 9003, 1.0, 7),
    (9001, 9002, 2.0, 1),
    (9002, 9001, 2.0, 1),
    (9100, 9100, 2.0, 1),
    (WIDE_USER, 9005, 1.0, 1),
    (0, WIDE_MOVIE, 5.0, 1),
]

MOVIES = [
    (0, "", ""),
    (9002, "Good, The Bad, The (1966)", " Drama ||drama|WAR "),
    (9003, 'Night, Theory of: Dr. `Café` "#1"', None),
    (9004, ": Only a Subtitle", "| |"),
    (9005, "Star Road: Part IV (1977)", "(none)"),
    (9006, "Star Road: Part V (1980)", "Space"),
    (9007, None, "Space"),
]

RATING_LINES = [
    "",
    "   ",
    "\t",
    "::::::",
    "user::movie::rating::time",
    " 007 :: 9002 :: 04.50 :: 0 ",
    "7::9002::4.5::0",
    "7::9002::4.5::0",
    "999999999999999999::9100::0.5::1",
    "1000000000000000000::1::3::1",
    "1:::2::3::4",
    "1::2::3::4::",
    "1::2::3.::4",
    "1::2::.5::4",
    "1::2::3e0::4",
    "1::2::+3::4",
    "1::2::0.49::x",
    "1::2::3::4\t",
    "1::2::3::4\u2028",
    "1::2::3::4\r1::2::3::4",
    "١::2::3::4",
]

MOVIE_LINES = [
    "",
    "9002",
    "9003::::Noir",
    ' 09100 ::First: a\\b "q" #::One::Two',
    "9100:::Second ::",
    "9101",
    "9006::Star Road: Part V (1980)::Space",
    "9007::Found\rTitle",
    "-1::Negative::Drama",
]

EVENTS = [
    (9002, 9002, "rate", 1.0, DST_GAP_TS),
    (9002, 9002, "rate", 2.0, DST_GAP_TS + ONE_MICROSECOND),
    (9002, 9002, "rate", 3.0, REQUEST_TS),
    (9002, 9002, "rate", 4.0, REQUEST_TS - ONE_MICROSECOND),
    (9002, 9003, "rate", 4.0, REQUEST_TS),
    (9002, 9003, "delete", 4.0, REQUEST_TS),
    (9003, 9003, "delete", None, REQUEST_TS),
    (9003, 9003, "rate", 2.5, REQUEST_TS),
    (9003, 9004, "delete", None, datetime(2001, 1, 1)),
    (9200, 9200, "delete", None, REQUEST_TS),
    (9200, 9201, "rate", 5.0, datetime(1969, 12, 31, 23, 59, 59, 500_000)),
    (9200, 9201, "rate", 1.0, None),
    (WIDE_USER, WIDE_MOVIE, "rate", 0.5, datetime(2024, 3, 3, 23, 59, 59)),
    (0, 0, "Rate", 3.0, REQUEST_TS),
    (0, 0, None, 3.0, REQUEST_TS),
    (0, 0, "rate", NAN, REQUEST_TS),
    (0, 0, "rate", None, REQUEST_TS),
    (None, 0, "delete", None, REQUEST_TS),
]

REQUESTS = [
    (9002, 9002),
    (9002, 9002),
    (None, 0),
    (0, None),
    (None, None),
    (9200, 9002),
    (0, 0),
]

SUBMISSIONS = [
    ("idle", None, None, 3.0),
    ("idle", 9002, 9003, NAN),
    ("idle", 9002, 9003, INF),
    ("idle", 9999, 9999, 3.0),
    ("", 9002, 9003, 2.0),
    ("", 9002, 9003, 2.0),
    ("", 9002, 9003, 50.0),
    ("", 9002, 9003, None),
    ("", 9002, 9001, 18.0),
]

FACTORS = [
    (9001, [0.1] * 30),
    (9002, [0.25] * 30),
    (9003, [0.25] * 30),
    (9004, [0.0] * 30),
    (9005, [NAN] + [0.1] * 29),
    (9006, [-INF] + [0.1] * 29),
    (9007, [0.1] * 31),
    (0, [None] * 30),
    (-7, None),
]

_EVENT_ROWS = [(i, *event, DST_GAP_TS) for i, event in enumerate(EVENTS, FIRST_ID)]

EDGE_CASE_ROWS = {
    "ratings": RATINGS,
    "holdout_ratings": HOLDOUT_RATINGS,
    "later_ratings": HOLDOUT_RATINGS,
    "movies": MOVIES,
    "rating_lines": list(enumerate(RATING_LINES, FIRST_ID)),
    "movie_lines": list(enumerate(MOVIE_LINES, FIRST_ID))[::-1],
    "rating_events": _EVENT_ROWS + _EVENT_ROWS[:3],
    "score_requests": [
        (i, *pair, REQUEST_TS) for i, pair in enumerate(REQUESTS, FIRST_ID)
    ],
    "submissions": SUBMISSIONS,
    "user_factors": FACTORS,
    "movie_factors": FACTORS,
}
