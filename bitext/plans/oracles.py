"""DuckDB SQL stating the results of the jobs that plain SQL can express.

Each statement reads the corpus tables registered as views under their own
names. The SQL text lives beside each job's code as a module constant.
"""

from __future__ import annotations
from bitext.plans.catalog_jobs import LATEST_VERSIONS_SQL
from bitext.plans.ingest_jobs import ALIGNMENT_ERRORS_SQL, INGEST_SQL
from bitext.plans.text_jobs import EXPORT_PAIRS_SQL
from bitext.plans.report_jobs import LANGUAGE_STATS_SQL, PARSE_IDS_SQL, SAMPLING_RATES_SQL, TERM_FREQUENCIES_SQL


def oracle_queries() -> dict[str, str]:
    return {
        "latest_dataset_versions": LATEST_VERSIONS_SQL,
        "language_stats_report": LANGUAGE_STATS_SQL,
        "sampling_rates": SAMPLING_RATES_SQL,
        "parse_dataset_ids": PARSE_IDS_SQL,
        "term_frequencies": TERM_FREQUENCIES_SQL,
        "export_pairs_tsv": EXPORT_PAIRS_SQL,
        "ingest_aligned_files": INGEST_SQL,
        "alignment_errors": ALIGNMENT_ERRORS_SQL,
    }
