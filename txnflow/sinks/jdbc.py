"""Replay-safe JDBC stores (PostgreSQL in production; any JDBC database with transactions).

Spark's JDBC writer commits per task, so a retried plain append can store rows twice. Each
write here first stages the batch in its own table with Spark's writer (in batches of
``batchsize`` rows, in parallel from the executors), then moves the rows the target lacks in
one transaction on the driver's connection and drops the stage. Repeating a batch inserts
nothing new. Text is staged with the writer's default column type and cast in the final insert.
"""

from __future__ import annotations

import time
import uuid
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession

LEDGER_DDL = (
    '"transactionId" TEXT NOT NULL PRIMARY KEY, "productId" TEXT, '
    '"productName" TEXT, "productCategory" TEXT, "productPrice" DECIMAL(10,2), '
    '"productQuantity" INT, "productBrand" TEXT, "currency" TEXT, '
    '"customerId" TEXT, "transactionDatetime" TIMESTAMP, "paymentMethod" TEXT, '
    '"totalAmount" DECIMAL(10,2)'
)
ORDER_BY_PRODUCT_DDL = (
    '"event_hour" TIMESTAMP, "productCategory" TEXT, "num_orders" BIGINT, '
    '"total_amount" DECIMAL(18,2)'
)
ORDER_BY_WINDOW_DDL = '"event_hour" TIMESTAMP, "num_orders" BIGINT, "total_amount" DECIMAL(18,2)'
TRANSACTIONS_DDL = (
    '"transaction_id" TEXT, "product_id" TEXT, "product_name" TEXT, '
    '"product_category" TEXT, "product_price" DOUBLE PRECISION, "product_quantity" INT, '
    '"product_brand" TEXT, "currency" TEXT, "customer_id" TEXT, '
    '"transaction_date" TIMESTAMP, "payment_method" TEXT, "total_amount" DOUBLE PRECISION'
)


@dataclass
class JdbcTable:
    """One target table: connection, name (unquoted) and column DDL."""

    url: str
    table: str
    ddl: str
    properties: dict = field(default_factory=dict)
    batchsize: int = 200

    def __post_init__(self):
        # Derby cannot compare its unlimited text type; this is its longest other one.
        if self.url.startswith("jdbc:derby:"):
            self.ddl = self.ddl.replace(" TEXT", " VARCHAR(32672)")

    def _props(self, spark: SparkSession):
        jprops = spark.sparkContext._jvm.java.util.Properties()
        for k, v in self.properties.items():
            jprops.setProperty(k, str(v))
        return jprops

    def execute(self, spark: SparkSession, statements: list[str]) -> None:
        """Run statements in one transaction on a connection from the Spark driver."""
        conn = spark.sparkContext._jvm.java.sql.DriverManager.getConnection(self.url, self._props(spark))
        try:
            conn.setAutoCommit(False)
            stmt = conn.createStatement()
            for s in statements:
                stmt.execute(s)
            conn.commit()
        except Exception:
            conn.rollback()
            raise
        finally:
            conn.close()

    def exists(self, spark: SparkSession, name: str | None = None) -> bool:
        conn = spark.sparkContext._jvm.java.sql.DriverManager.getConnection(self.url, self._props(spark))
        try:
            meta = conn.getMetaData()
            for candidate in {name or self.table, (name or self.table).upper(), (name or self.table).lower()}:
                if meta.getTables(None, None, candidate, None).next():
                    return True
            return False
        finally:
            conn.close()

    @property
    def quoted(self) -> str:
        """The table name as a quoted identifier (``transaction`` is a reserved word in some
        databases)."""
        return f'"{self.table}"'

    def create_if_missing(self, spark: SparkSession) -> None:
        if not self.exists(spark):
            self.execute(spark, [f"CREATE TABLE {self.quoted} ({self.ddl})"])

    def stage(self, rows: DataFrame, name: str) -> None:
        opts = dict(self.properties, batchsize=str(self.batchsize))
        rows.write.jdbc(self.url, name, mode="errorifexists", properties=opts)

    def drop_stage(self, spark: SparkSession, name: str) -> None:
        """Drop the stage table of a failed attempt, if the attempt got as far as creating it."""
        if self.exists(spark, name):
            self.execute(spark, [f"DROP TABLE {name}"])

    def read(self, spark: SparkSession) -> DataFrame:
        return spark.read.jdbc(self.url, self.quoted, properties=self.properties)


def _columns(ddl: str) -> list[str]:
    return [part.split('"')[1] for part in ddl.split(", ") if part.startswith('"')]


def _types(ddl: str) -> dict[str, str]:
    out = {}
    for part in ddl.split(", "):
        if part.startswith('"'):
            name = part.split('"')[1]
            out[name] = part.split('"')[2].strip().split(" NOT")[0].split(" PRIMARY")[0]
    return out


def _cast(alias: str, col: str, types: dict[str, str]) -> str:
    return f'CAST({alias}."{col}" AS {types[col]})'


def _same(col: str, types: dict[str, str]) -> str:
    a, b = _cast("s", col, types), f't."{col}"'
    return f"({b} = {a} OR ({b} IS NULL AND {a} IS NULL))"


def _stage_name(table: str, batch_id: int) -> str:
    """A stage table of its own for each attempt, so no attempt replaces another's table."""
    return f"{table}_STAGE_{batch_id}_{uuid.uuid4().hex[:8].upper()}"


def insert_missing_keys(spark: SparkSession, target: JdbcTable, rows: DataFrame, keys: list[str],
                        batch_id: int, retries: int = 5, wait_seconds: float = 1.0,
                        guard: bool = True) -> None:
    """Insert rows whose keys (null-safe) the target lacks; one transaction per batch.

    Without ``guard`` every staged row is inserted, so a key constraint rejects a batch that
    repeats a stored key.
    """
    target.create_if_missing(spark)
    cols = _columns(target.ddl)
    types = _types(target.ddl)
    select = ", ".join(_cast("s", c, types) for c in cols)
    match = " AND ".join(_same(k, types) for k in keys)
    names = ", ".join(f'"{c}"' for c in cols)

    def statements(stage: str) -> list[str]:
        where = f" WHERE NOT EXISTS (SELECT 1 FROM {target.quoted} t WHERE {match})" if guard else ""
        return [
            f"INSERT INTO {target.quoted} ({names}) SELECT {select} FROM {stage} s{where}",
            f"DROP TABLE {stage}",
        ]

    for attempt in range(retries + 1):
        stage = _stage_name(target.table, batch_id)
        try:
            target.stage(rows.select(*cols), stage)
            target.execute(spark, statements(stage))
            return
        except Exception:
            target.drop_stage(spark, stage)
            if attempt == retries:
                raise
            time.sleep(wait_seconds)


def insert_new_messages(spark: SparkSession, target: JdbcTable, rows: DataFrame, batch_id: int,
                        retries: int = 5, wait_seconds: float = 1.0) -> None:
    """Append rows (with ``_partition``, ``_offset``) unless their message is already stored.

    Stored messages are remembered in ``<table>_STORED`` in the same transaction as the insert.
    """
    target.create_if_missing(spark)
    ledger = JdbcTable(target.url, f"{target.table}_STORED",
                       '"_partition" INT NOT NULL, "_offset" BIGINT NOT NULL, PRIMARY KEY ("_partition", "_offset")',
                       target.properties)
    ledger.create_if_missing(spark)
    cols = _columns(target.ddl)
    types = _types(target.ddl)
    names = ", ".join(f'"{c}"' for c in cols)

    def statements(stage: str) -> list[str]:
        seen = (f'NOT EXISTS (SELECT 1 FROM {ledger.quoted} d WHERE d."_partition" = s."_partition" '
                f'AND d."_offset" = s."_offset")')
        return [
            f"INSERT INTO {target.quoted} ({names}) SELECT {', '.join(_cast('s', c, types) for c in cols)} "
            f"FROM {stage} s WHERE {seen}",
            f'INSERT INTO {ledger.quoted} ("_partition", "_offset") SELECT s."_partition", s."_offset" '
            f"FROM {stage} s WHERE {seen}",
            f"DROP TABLE {stage}",
        ]

    for attempt in range(retries + 1):
        stage = _stage_name(target.table, batch_id)
        try:
            target.stage(rows.select(*cols, "_partition", "_offset"), stage)
            target.execute(spark, statements(stage))
            return
        except Exception:
            target.drop_stage(spark, stage)
            if attempt == retries:
                raise
            time.sleep(wait_seconds)


class JdbcLedgerStore:
    """Ledger in a JDBC table with the same interface as ``sinks.stores.LedgerStore``.

    ``fail_on_existing`` drops the NOT EXISTS guard, so an id already stored makes the
    database reject the batch on its primary key.
    """

    def __init__(self, target: JdbcTable, fail_on_existing: bool = False):
        self.target = target
        self.fail_on_existing = fail_on_existing

    def insert_if_absent(self, spark: SparkSession, rows: DataFrame, batch_id: int) -> None:
        keys = [] if self.fail_on_existing else ["transactionId"]
        if keys:
            insert_missing_keys(spark, self.target, rows, keys, batch_id)
        else:
            insert_missing_keys(spark, self.target, rows, ["transactionId"], batch_id, retries=0,
                                guard=False)

    def read(self, spark: SparkSession) -> DataFrame:
        return self.target.read(spark)


class JdbcWindowStore:
    """order_by_product / order_by_window in JDBC, like ``sinks.stores.WindowStore``."""

    def __init__(self, target: JdbcTable, keys: list[str]):
        self.target = target
        self.keys = keys

    def append_absent(self, spark: SparkSession, rows: DataFrame, batch_id: int) -> None:
        insert_missing_keys(spark, self.target, rows, self.keys, batch_id)

    def read(self, spark: SparkSession) -> DataFrame:
        return self.target.read(spark)


class JdbcRowStore:
    """The replay table in JDBC, like ``sinks.stores.RowStore``."""

    def __init__(self, target: JdbcTable):
        self.target = target

    def insert_new(self, spark: SparkSession, rows: DataFrame, batch_id: int) -> None:
        insert_new_messages(spark, self.target, rows, batch_id)

    def read(self, spark: SparkSession) -> DataFrame:
        return self.target.read(spark)


# Table names of the relational targets the jobs write to.
LEDGER_TABLE = "transaction"
CATEGORY_WINDOW_TABLE = "order_by_product"
TOTAL_WINDOW_TABLE = "order_by_window"
REPLAY_TABLE = "transactions"


def jdbc_ledger(url: str, properties: dict | None = None, table: str = LEDGER_TABLE,
                fail_on_existing: bool = False) -> JdbcLedgerStore:
    return JdbcLedgerStore(JdbcTable(url, table, LEDGER_DDL, dict(properties or {})), fail_on_existing)


def jdbc_window_stores(url: str, properties: dict | None = None) -> tuple[JdbcWindowStore, JdbcWindowStore]:
    """(order_by_product, order_by_window) stores for the windowed aggregation job."""
    props = dict(properties or {})
    return (
        JdbcWindowStore(JdbcTable(url, CATEGORY_WINDOW_TABLE, ORDER_BY_PRODUCT_DDL, props),
                        ["event_hour", "productCategory"]),
        JdbcWindowStore(JdbcTable(url, TOTAL_WINDOW_TABLE, ORDER_BY_WINDOW_DDL, props), ["event_hour"]),
    )


def jdbc_replay_rows(url: str, properties: dict | None = None, table: str = REPLAY_TABLE) -> JdbcRowStore:
    return JdbcRowStore(JdbcTable(url, table, TRANSACTIONS_DDL, dict(properties or {})))
