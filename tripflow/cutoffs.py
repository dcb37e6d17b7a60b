"""Cutoff timestamps for the built-in queries. The jobs themselves accept any cutoff."""

from datetime import datetime

FIRST_FORTNIGHT_END = datetime(2026, 2, 16)
THIRD_WEEK_END = datetime(2026, 2, 23)
SECOND_FORTNIGHT_END = datetime(2026, 3, 2)
LAST_WEEK_START = datetime(2026, 3, 9)
LAST_DAY_START = datetime(2026, 3, 15)

# Upper bounds for a three-run backfill; the last run processes all remaining records.
FORTNIGHTLY_CUTOFFS = (FIRST_FORTNIGHT_END, SECOND_FORTNIGHT_END, None)
