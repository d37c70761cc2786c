"""Sources and sinks: Parquet table folders, CSV landing folders and
catalog databases with staged, recoverable table replacement."""

from paylens.sources.catalog import publish_table, recover_publishes, write_table
from paylens.sources.csv_ingest import ingest_csv_dir
from paylens.sources.tables import PaymentTables, read_table, read_tables, table_path

__all__ = [
    "PaymentTables",
    "ingest_csv_dir",
    "publish_table",
    "read_table",
    "read_tables",
    "recover_publishes",
    "table_path",
    "write_table",
]
