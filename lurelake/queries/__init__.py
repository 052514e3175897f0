"""Named queries: every report and job as one call that takes a session and a data folder.

A data folder is a store that may also hold the inputs ``log_lines``, ``ip_ranges``,
``geo_responses``, ``legacy_predictions`` and ``cluster_model``, each as ``<name>.parquet``. No
query changes it. One that runs a writing job does so on a working copy and returns the outcome.

Where a result can be stated in SQL, ``sql/<module>/<name>.sql`` states it for DuckDB.
"""

from __future__ import annotations

from datetime import datetime

# The moments that queries take as "now" unless told otherwise, so that runs can be repeated: one
# for reports on the store, and one for reports on the log that follows it.
STORE_NOW = datetime(2025, 3, 28, 23, 50)
LOG_NOW = datetime(2025, 4, 8, 23, 50)
