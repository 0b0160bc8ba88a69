"""Payment counts per state, updated with deltas from changed orders instead of a full recount."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from martsmith.functions.orders import is_delete
from martsmith.incremental.feed import CHANGE_VERSION, get_unapplied_changes
from martsmith.marts.business import (
    count_payment_uses,
    get_top_payment_types,
    rank_payment_types,
    count_weighted_payment_uses,
)
from martsmith.operators.frames import union_by_name
from martsmith.operators.joins import skew_join
from martsmith.sinks.keyed_table import KeyedTable
from martsmith.sinks.targets import FolderTarget, Target
from martsmith.sources.schemas import (
    CUSTOMERS,
    LONG,
    ORDER_UPDATES,
    ORDERS,
    PAYMENTS,
    TEXT,
    build_schema,
)
from martsmith.sources.tables import read_tables
from martsmith.workspace import materialize, resolve_output_dir, scratch_scope

_GROUP_COLUMNS = ("customer_state", "payment_type")
_COUNTS_SCHEMA = build_schema(
    customer_state=TEXT, payment_type=TEXT, uses_before=LONG, uses_after=LONG
)
_APPLIED_CHANGES_SCHEMA = ORDER_UPDATES.part(
    "order_id", "customer_id", *CHANGE_VERSION.names
)


@dataclass(frozen=True)
class PaymentUsage:
    """Payment counts stored in ``out_dir`` and the static tables used to initialise them."""

    customers: DataFrame
    orders: DataFrame
    payments: DataFrame
    out_dir: str

    @property
    def counts(self) -> KeyedTable:
        """Usage counts per state and payment type, before and after all applied changes."""
        return KeyedTable(
            self.orders.sparkSession,
            f"{self.out_dir}/usage",
            _COUNTS_SCHEMA,
            _GROUP_COLUMNS,
        )

    @property
    def applied(self) -> KeyedTable:
        """The latest change applied to the counts for each changed order."""
        return KeyedTable(
            self.orders.sparkSession,
            f"{self.out_dir}/applied",
            _APPLIED_CHANGES_SCHEMA,
            ORDERS.key,
        )

    def apply(self, updates: DataFrame, target: Target) -> None:
        """Apply a change feed batch to the counts and overwrite ``statewisepayment``.

        Changes are marked as applied only after the counts are written. If a run fails between
        the two writes, the retry starts from the previous counts. Replaying a batch is idempotent.
        """
        if not self.counts.exists():
            usage = count_payment_uses(self.customers, self.orders, self.payments)
            self.counts.merge(
                usage.withColumns(dict.fromkeys(_COUNTS_SCHEMA.names[2:], col("uses")))
            )
        version = max(self.applied.next_version(), 1)
        with scratch_scope(updates.sparkSession):
            batch = updates.select(*_APPLIED_CHANGES_SCHEMA.names, "change_kind")
            changes = materialize(get_unapplied_changes(batch, self.applied.log()))
            deltas = count_weighted_payment_uses(
                self.customers, self._moves(changes), self.payments
            )
            self.counts.add(deltas.withColumnRenamed("uses", "uses_after"), version)
            self.applied.merge(changes, remove_when=is_delete(), version=version)
        current_usage = (
            self.counts.read()
            .withColumnRenamed("uses_after", "uses")
            .filter("uses > 0")
        )
        target.replace(
            "statewisepayment",
            get_top_payment_types(current_usage).select(*_GROUP_COLUMNS),
        )

    def report(self) -> DataFrame:
        """Return before and after counts, with ``is_top`` marking each state's most used type."""
        is_top = (rank_payment_types("uses_after") == 1) & (col("uses_after") > 0)
        return (
            self.counts.read()
            .filter("uses_before + uses_after > 0")
            .withColumn("is_top", is_top)
        )

    def _moves(self, changes: DataFrame) -> DataFrame:
        """Return net weights per order and customer: -1 per retracted row, +1 per new row."""
        key_columns = ("order_id", "customer_id")
        changed_ids = changes.select("order_id")
        first_change_ids = changed_ids.join(
            ORDERS.once(self.applied.log()), "order_id", "left_anti"
        )
        retractions = union_by_name(
            skew_join(
                self.orders.select(*key_columns),
                first_change_ids,
                "order_id",
                "left_semi",
            ),
            self.applied.read()
            .select(*key_columns)
            .join(changed_ids, "order_id", "left_semi"),
        )
        additions = changes.filter(~is_delete()).select(*key_columns)
        return (
            union_by_name(
                retractions.withColumn("weight", lit(-1)),
                additions.withColumn("weight", lit(1)),
            )
            .groupBy(*key_columns)
            .agg(F.sum("weight").alias("weight"))
            .filter("weight != 0")
        )


def payment_usage_incremental(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Apply the order change feed and report old and new payment counts and top type per state."""
    updates, *static_tables = read_tables(
        spark, data_dir, ORDER_UPDATES, CUSTOMERS, ORDERS, PAYMENTS
    )
    usage = PaymentUsage(*static_tables, resolve_output_dir(spark, out_dir))
    usage.apply(updates, FolderTarget(usage.out_dir))
    return usage.report()
