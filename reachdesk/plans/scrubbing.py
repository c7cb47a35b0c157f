"""The scrubbing job: pseudonymise both inputs with one numbering and save them.

The lookups are built once (their numbering checkpoints the row sequence
to the shared checkpoint folder) and applied to both tables; each table is
written as Parquet in its canonical schema, so the report jobs read the
scrubbed data exactly as they read the originals.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from reachdesk.operators import scrub
from reachdesk.sources import sinks


def run_scrub_dataset(queue: DataFrame, calls: DataFrame, output_dir: str) -> tuple[str, str]:
    """Write the scrubbed queue and call tables below ``output_dir``; return their paths."""
    scrubbed_queue, scrubbed_calls = scrub.scrub_tables(queue, calls)
    return sinks.write_scrubbed(scrubbed_queue, scrubbed_calls, output_dir)


def read_scrub_dataset(spark: SparkSession, output_dir: str) -> DataFrame:
    """Both written tables read back and tagged by source."""
    return scrub.combine_scrubbed(*sinks.read_scrubbed(spark, output_dir))
