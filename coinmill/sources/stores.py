"""Sinks that load jobs append to: a `Table` or a document store collection."""

import uuid
from collections.abc import Mapping
from dataclasses import dataclass, field
from typing import Protocol

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from coinmill.runtime import shared_folder
from coinmill.sources.tables import Table


class Store(Protocol):
    """A sink that supports appending rows."""

    def append(self, df: DataFrame, label: str = "") -> object:
        """Append all rows. Repeated writes with the same ``label`` are idempotent."""


@dataclass(frozen=True)
class DocumentStore:
    """Writes to a MongoDB collection using the MongoDB Spark connector.

    ``uri`` is the connection string with any credentials; ``options`` are passed to the connector.
    """

    uri: str = field(repr=False)
    database: str
    collection: str
    options: Mapping[str, str] = field(default_factory=dict, repr=False)
    connector: str = "mongodb"

    def append(self, df: DataFrame, label: str = "") -> None:
        """Write one document per row.

        No transaction spans the Spark job, so rows are first staged with a stable ``_id``. The
        connector upserts by ``_id``, so retrying a task or repeating a write with the same label
        does not create duplicates.
        """
        label = label or uuid.uuid4().hex
        spark = df.sparkSession
        base_dir = f"{shared_folder(spark)}/coinmill/documents/{self.database}.{self.collection}"
        document_id = F.concat_ws(":", F.lit(label), F.monotonically_increasing_id())
        staging_table = Table(spark, f"{base_dir}/{label}")
        documents_df = staging_table.append(df.withColumn("_id", document_id), label)
        options = {
            "connection.uri": self.uri,
            "database": self.database,
            "collection": self.collection,
            "operationType": "replace",
            **self.options,
        }
        documents_df.write.format(self.connector).options(**options).mode(
            "append"
        ).save()
