"""Output targets for publishing marts.

Publishing overwrites the entire table. An overwrite deletes the old rows before computing the new
ones, so the result is materialized in a scratch table first. If the computation fails, the
existing table is left intact.
"""

import os
from collections.abc import Mapping
from dataclasses import dataclass, field
from typing import Protocol

from pyspark.sql import DataFrame, SparkSession

from martsmith.workspace import materialize_if_needed, scratch_scope

PATH_ENV_VAR = "MARTSMITH_TARGET_PATH"
FORMAT_ENV_VAR = "MARTSMITH_TARGET_FORMAT"
SCHEMA_ENV_VAR = "MARTSMITH_TARGET_SCHEMA"
OPTION_PREFIX = "MARTSMITH_TARGET_OPTION_"


class Target(Protocol):
    def replace(self, table: str, df: DataFrame) -> None:
        """Overwrite ``table`` with ``df``."""

    def read(self, spark: SparkSession, table: str) -> DataFrame:
        """Read the current contents of ``table``."""


@dataclass(frozen=True)
class FolderTarget:
    """A file-based target with one directory per table under ``path``."""

    path: str
    format: str = "parquet"
    options: Mapping[str, str] = field(default_factory=dict, repr=False)

    def replace(self, table: str, df: DataFrame) -> None:
        _overwrite(df, self.format, {**self.options, "path": f"{self.path}/{table}"})

    def read(self, spark: SparkSession, table: str) -> DataFrame:
        return (
            spark.read.format(self.format)
            .options(**self.options)
            .load(f"{self.path}/{table}")
        )


@dataclass(frozen=True)
class WarehouseTarget:
    """An external warehouse, accessed through JDBC or any connector that accepts ``dbtable``.

    The options contain credentials, so they are excluded from ``repr`` to keep them out of logs.
    """

    format: str
    options: Mapping[str, str] = field(repr=False)
    schema: str | None = None

    def replace(self, table: str, df: DataFrame) -> None:
        _overwrite(df, self.format, self._options_for(table))

    def read(self, spark: SparkSession, table: str) -> DataFrame:
        return spark.read.format(self.format).options(**self._options_for(table)).load()

    def _options_for(self, table: str) -> dict[str, str]:
        return {
            **self.options,
            "dbtable": f"{self.schema}.{table}" if self.schema else table,
        }


def _overwrite(df: DataFrame, data_format: str, options: Mapping[str, str]) -> None:
    with scratch_scope(df.sparkSession):
        materialize_if_needed(df).write.format(data_format).options(**options).save(
            mode="overwrite"
        )


def target_from_environment(environ: Mapping[str, str] = os.environ) -> Target:
    """Return a ``FolderTarget`` if a path is set, or a ``WarehouseTarget`` if only a format is.

    ``MARTSMITH_TARGET_OPTION_URL`` becomes the option ``url``, and so on. Mixed-case option names
    are passed through unchanged for case-sensitive connectors.
    """
    options = {}
    for env_var, value in environ.items():
        if env_var.startswith(OPTION_PREFIX):
            name = env_var.removeprefix(OPTION_PREFIX)
            options[name.lower() if name.isupper() else name] = value
    path = environ.get(PATH_ENV_VAR)
    data_format = environ.get(FORMAT_ENV_VAR)
    if path:
        return FolderTarget(path, data_format or "parquet", options)
    if data_format:
        return WarehouseTarget(data_format, options, environ.get(SCHEMA_ENV_VAR))
    raise ValueError(f"no target is configured: set {PATH_ENV_VAR} or {FORMAT_ENV_VAR}")
