"""Descriptions of the three daily banking feeds.

Each feed lands as comma-separated text with a header. Every column is read
as a nullable string; typing happens only when the current (silver) table is
built. An ``Entity`` says what the feed is called, which column is its key,
and which columns follow the key in file order. The batch jobs, the streams
and the quality checks are all driven by these descriptions, so a fourth feed
needs one more ``Entity`` and nothing else.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql.types import DateType, StringType, StructField, StructType


@dataclass(frozen=True)
class Entity:
    """One landing feed.

    name: the entity word used in landing file names and in logs.
    feed_table: the table name under which the landed rows are kept.
    key: the primary key column.
    values: the non-key columns in file order.
    added: those of ``values`` that joined the feed later, so that older tables lack them.
    """

    name: str
    feed_table: str
    key: str
    values: tuple[str, ...]
    added: tuple[str, ...] = ()

    @property
    def columns(self) -> tuple[str, ...]:
        """Feed columns in file order, key first."""
        return (self.key, *self.values)

    @property
    def csv_schema(self) -> StructType:
        """Declared landing schema: every column is nullable text."""
        return StructType([StructField(c, StringType(), True) for c in self.columns])

    @property
    def staged_schema(self) -> StructType:
        """Schema of a staged day: the feed columns plus the batch date."""
        return StructType(
            [*self.csv_schema.fields, StructField("process_date", DateType(), True)]
        )


CUSTOMERS = Entity(
    name="customers",
    feed_table="customer_feed",
    key="customer_id",
    values=("first_name", "last_name", "email", "phone", "city", "country", "updated_at"),
)

ACCOUNTS = Entity(
    name="accounts",
    feed_table="account_feed",
    key="account_id",
    values=("customer_id", "account_type", "balance", "created_at"),
)

TRANSACTIONS = Entity(
    name="transactions",
    feed_table="transaction_feed",
    key="transaction_id",
    values=(
        "account_id",
        "customer_id",
        "amount",
        "transaction_type",
        "merchant",
        "transaction_date",
    ),
)

ENTITIES: dict[str, Entity] = {e.name: e for e in (CUSTOMERS, ACCOUNTS, TRANSACTIONS)}
