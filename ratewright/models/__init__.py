"""Rating models: fitting, tuning, scoring, saving and loading."""
