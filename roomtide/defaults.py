"""Defaults shared by several jobs. Dates are always parameters, so results never depend on the system clock."""

from datetime import date

TODAY = date(2025, 1, 1)
HISTORY_START = date(2019, 1, 1)
HISTORY_END = date(2024, 12, 31)
TRAIN_CUTOFF = date(2024, 6, 30)
FORECAST_DAYS = 400
# Drift-triggered retraining holds out this many most recent days to measure the new baseline.
DRIFT_HOLDOUT_DAYS = 28
SEED = 42
