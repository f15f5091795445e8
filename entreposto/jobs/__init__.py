"""Job entry points. Each takes a SparkSession and the source directory and returns a DataFrame.

Jobs that write tables also take ``warehouse_dir``. If it is omitted, the job uses a temporary
warehouse that is removed when the application exits.
"""

from datetime import date

# Default business date for job runs.
AS_OF = date(2026, 1, 1)
