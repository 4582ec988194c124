"""Data-quality profiling for landed CSV files and tables, on Apache Spark."""

import sys

from pyspark import cloudpickle

from tallyport.jobs.reports import profile_csv_file, profile_table
from tallyport.jobs.runs import profile_requested_objects
from tallyport.operators.correlations import column_correlations
from tallyport.operators.dependencies import column_dependencies
from tallyport.operators.frequencies import text_stats, value_counts
from tallyport.operators.missing import null_counts
from tallyport.operators.numeric import numeric_stats, quartiles
from tallyport.operators.outliers import iqr_fences, outlier_rows, outlier_summary
from tallyport.operators.profile import column_profile
from tallyport.operators.report import sample_rows, table_report
from tallyport.operators.summary import table_summary
from tallyport.session import build_session
from tallyport.sources.csv_file import read_csv
from tallyport.sources.reports import read_reports
from tallyport.sources.uploads import Uploads
from tallyport.streaming.landing import sweep_folder, watch_folder
from tallyport.streaming.notifications import profile_announced_objects

# Pickle helpers by value so that executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

__all__ = [
    "Uploads",
    "build_session",
    "column_correlations",
    "column_dependencies",
    "column_profile",
    "iqr_fences",
    "null_counts",
    "numeric_stats",
    "outlier_rows",
    "outlier_summary",
    "profile_announced_objects",
    "profile_csv_file",
    "profile_requested_objects",
    "profile_table",
    "quartiles",
    "read_csv",
    "read_reports",
    "sample_rows",
    "sweep_folder",
    "table_report",
    "table_summary",
    "text_stats",
    "value_counts",
    "watch_folder",
]
