"""Run parameters of the bundled sample warehouse.

The sample tables describe a source whose clock stops at 2024-01-30 18:00:00, so a run "today"
would select nothing. Jobs default to that run; a scheduler passes its own clock instead.
"""

STANDARD_AS_OF = "2024-01-30"
STANDARD_RUN_TS = "2024-01-30 18:00:00"
WINDOW_START = "2024-01-29 00:00:00"
