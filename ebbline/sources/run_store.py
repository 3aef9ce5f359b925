"""Storage for metric reports, partitioned by run ID so that experiments can be compared."""

import re
from collections.abc import Iterator, Mapping

from pyspark.sql import DataFrame, SparkSession

from ebbline.operators.selection import align_schema
from ebbline.sources import files
from ebbline.sources.tables import overwrite_output, create_small_df

REPORT_SCHEMA = "metric string, value double, text string"


class RunStore:
    """Single-writer store for JSON reports under `<path>/run_id=<n>/report=<name>`.

    The run ID is persisted as a marker file, so a restarted job resumes from it.
    """

    def __init__(self, spark: SparkSession, path: str):
        self._spark = spark
        self._path = path

    def current_run(self) -> int:
        """Return the run ID that the next report will be saved under."""
        return max(
            map(int, files.list_directory(self._spark, f"{self._path}/_run_number")),
            default=1,
        )

    def save_table(
        self, report_name: str, metrics: DataFrame, last: bool = False
    ) -> int:
        """Overwrite a report in the current run with rows of `metric` and `value` or `text`.

        If `last` is true, advance to the next run afterwards. Return the run ID written to.
        """
        if not re.fullmatch(r"[\w-]+", report_name):
            raise ValueError(
                f"A report name has only letters, digits, '_' and '-', not {report_name!r}."
            )
        run_id = self.current_run()
        report_df = align_schema(metrics, REPORT_SCHEMA, fill=None)
        overwrite_output(
            report_df, f"{self._path}/run_id={run_id}/report={report_name}", "json"
        )
        if last:
            files.write_text(self._spark, f"{self._path}/_run_number/{run_id + 1}")
        return run_id

    def save(
        self, report_name: str, content: Mapping[str, object], last: bool = False
    ) -> int:
        """Flatten nested values into dot-separated metric names and save them with `save_table`."""
        metrics = create_small_df(
            self._spark, _flatten_metrics("", content), REPORT_SCHEMA
        )
        return self.save_table(report_name, metrics.coalesce(1), last)

    def read(self) -> DataFrame:
        """Read all stored metrics with their `run_id` and `report`."""
        schema = f"run_id int, report string, {REPORT_SCHEMA}"
        if not files.exists(self._spark, self._path):
            return create_small_df(self._spark, [], schema)
        metrics = self._spark.read.schema(schema).json(self._path)
        return metrics.select("run_id", "report", "metric", "value", "text")


def _flatten_metrics(
    name: str, content: object
) -> Iterator[tuple[str, float | None, str | None]]:
    if isinstance(content, list | tuple):
        content = dict(enumerate(content))
    if isinstance(content, Mapping):
        for key, value in content.items():
            yield from _flatten_metrics(f"{name}.{key}" if name else str(key), value)
    elif isinstance(content, int | float):
        yield name, float(content), None
    else:
        yield name, None, None if content is None else str(content)
