"""Read and write relational database tables over JDBC using the caller's connection settings."""

from __future__ import annotations

import logging
from collections.abc import Callable, Collection, Iterator, Mapping, Sequence
from contextlib import ExitStack, closing, contextmanager
from dataclasses import dataclass, field
from uuid import uuid4

from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType, StringType, StructType

from tillhouse.errors import IntegrityError
from tillhouse.session import is_local
from tillhouse.sources.fitting import JdbcColumn, find_schema_violations

log = logging.getLogger(__name__)

# Reporting databases often lack transactions, so marts use non-transactional batch inserts.
REPORTING_OPTIONS = {"batchsize": "1000", "isolationLevel": "NONE"}
MAX_LOAD_ATTEMPTS = 3

# SQLSTATE values and vendor error codes that indicate a missing table or schema.
_NO_SUCH_TABLE_STATES = {
    "42P01",
    "42S02",
    "42S04",
    "42X05",
    "42Y07",
    "42704",
    "3F000",
    "S0002",
}
_NO_SUCH_TABLE_CODES = {"clickhouse": 60, "ch": 60, "oracle": 942}
# These dialects measure string width in UTF-16 code units, so one character can count as two.
_UTF16_WIDTH_DIALECTS = {"derby", "h2", "sqlserver"}
# Without an integer column, reads are partitioned by the total length of up to this many strings.
_MAX_PARTITION_TEXT_COLUMNS = 8

_CONNECTION_FAILURE_STATE = "08006"
# Concurrent insert tasks would otherwise spend half their time on failed table lock escalations.
_DISABLE_LOCK_ESCALATION_SQL = "CALL SYSCS_UTIL.SYSCS_SET_DATABASE_PROPERTY('derby.locks.escalationThreshold', '2000000000')"


@dataclass(frozen=True)
class Database:
    """A JDBC database. `options` holds Spark's JDBC options, including credentials.

    `connections` limits the concurrent connections used to read or write a table. `tables` maps
    logical table names to physical names where they differ.
    `splits` configures partitioned reads per table: either an integer column for range
    partitioning, or a list of SQL predicates such that every row matches exactly one.
    """

    spark: SparkSession
    url: str = field(repr=False)
    options: Mapping[str, str] = field(default_factory=dict, repr=False)
    connections: int = 8
    tables: Mapping[str, str] = field(default_factory=dict)
    splits: Mapping[str, str | Sequence[str]] = field(default_factory=dict)

    def has(self, name: str) -> bool:
        """Return whether a table exists. Other errors, such as permission denied, are re-raised."""
        try:
            self._execute(f"SELECT 1 FROM {self.table(name)} WHERE 1 = 0")
        except Py4JJavaError as error:
            sql_state = error.java_exception.getSQLState()
            error_code = error.java_exception.getErrorCode()
            if (
                sql_state in _NO_SUCH_TABLE_STATES
                or error_code == _NO_SUCH_TABLE_CODES.get(self._product)
            ):
                return False
            raise
        return True

    def read(
        self,
        name: str,
        schema: str | None = None,
        optional_columns: Collection[str] = (),
    ) -> DataFrame:
        """Read a table in parallel, with predicate pushdown and column pruning.

        If `schema` is given, cast to it. Only `optional_columns` may be missing; they read as null.
        """
        df = self._in_parallel(name)
        if schema is None:
            return df
        target_schema = StructType.fromDDL(schema)
        missing_columns = set(target_schema.names) - {
            column.lower() for column in df.columns
        }
        if missing_required := sorted(missing_columns.difference(optional_columns)):
            raise ValueError(
                f"{self.table(name)} lacks the columns {', '.join(missing_required)}."
            )
        return df.select(
            [
                (F.lit(None) if f.name in missing_columns else F.col(f.name))
                .cast(f.dataType)
                .alias(f.name)
                for f in target_schema
            ]
        )

    def create_missing(
        self,
        name: str,
        template_df: DataFrame,
        widths: Mapping[str, int] | None = None,
        primary_key: str | None = None,
        constraints: Sequence[str] = (),
    ) -> None:
        """Create an empty table with the schema of `template_df` if it does not exist.

        Optionally set string `widths` in characters, a `primary_key` and SQL `constraints`.
        """
        if self.has(name):
            return
        if not (widths or primary_key or constraints):
            self._write(name, template_df.limit(0), "ignore")
            return
        jdbc_utils = (
            self.spark._jvm.org.apache.spark.sql.execution.datasources.jdbc.JdbcUtils
        )
        units_per_char = 2 if self._product in _UTF16_WIDTH_DIALECTS else 1
        column_defs = []
        for column in template_df._jdf.schema().fields():
            sql_type = jdbc_utils.getJdbcType(
                column.dataType(), self._dialect
            ).databaseTypeDefinition()
            if width := (widths or {}).get(column.name()):
                sql_type = f"VARCHAR({width * units_per_char})"
            key_clause = " NOT NULL PRIMARY KEY" if column.name() == primary_key else ""
            column_defs.append(f"{self.quoted(column.name())} {sql_type}{key_clause}")
        self._execute(
            f"CREATE TABLE {self.table(name)} ({', '.join([*column_defs, *constraints])})"
        )

    def require_fit(self, name: str, df: DataFrame) -> None:
        """Raise `IntegrityError` if `df` violates the table's column definitions."""
        if violations := find_schema_violations(
            df, self._columns(name), self._product in _UTF16_WIDTH_DIALECTS
        ):
            raise IntegrityError(
                f"The rows do not fit {self.table(name)}: {'; '.join(violations)}."
            )

    def empty(self, name: str, cascade: bool = False) -> None:
        """Truncate a table, preserving its definition, constraints and grants.

        With `cascade`, first truncate every table that references it, directly or transitively.
        """
        for table in [*(self._referring(name) if cascade else ()), self.table(name)]:
            try:
                self._execute(f"TRUNCATE TABLE {table}")
            except Py4JJavaError:
                log.info(
                    "%s cannot be truncated, as when a foreign key points at it", table
                )
                self._execute(f"DELETE FROM {table}")

    def fill(self, name: str, df: DataFrame) -> None:
        """Insert rows into an empty table."""
        # Spark binds null strings as CLOBs on Derby, which length-limited columns reject.
        if self._product == "derby" and any(
            c.has_width for c in self._columns(name).values()
        ):
            self.append_together({name: df})
            return

        def insert(is_retry: bool) -> None:
            if is_retry:
                self.empty(name)
            self._write(name, df, "append")

        self._load_once(name, df, insert)

    def append_together(self, tables: Mapping[str, DataFrame]) -> None:
        """Append rows to multiple tables atomically.

        Tasks load new staging tables in parallel, then one transaction copies them to the targets.
        """
        with ExitStack() as cleanup:
            insert_statements = []
            for name, df in tables.items():
                staging_table, target_columns = (
                    f"staging_{uuid4().hex[:20]}",
                    self._columns(name),
                )
                self.create_missing(staging_table, df)
                cleanup.callback(self._execute, f"DROP TABLE {staging_table}")
                self.fill(staging_table, df)
                column_list = ", ".join(
                    self.quoted(target_columns[column].name) for column in df.columns
                )
                insert_statements.append(
                    f"INSERT INTO {self.table(name)} ({column_list}) SELECT * FROM {staging_table}"
                )
            with self._connect() as connection, closing(
                connection.createStatement()
            ) as statement:
                connection.setAutoCommit(False)
                try:
                    for sql in insert_statements:
                        statement.execute(sql)
                    connection.commit()
                finally:
                    connection.rollback()

    def recreate(self, name: str, df: DataFrame) -> None:
        """Overwrite a table's schema and data without requiring transaction support."""

        def overwrite(is_retry: bool) -> None:
            self._write(name, df, "overwrite", REPORTING_OPTIONS)

        self._load_once(name, df, overwrite)

    def table(self, name: str) -> str:
        """Resolve a logical table name to its physical name in the database."""
        return self.tables.get(name, name)

    def quoted(self, identifier: str) -> str:
        return self._dialect.quoteIdentifier(identifier)

    def _in_parallel(self, name: str) -> DataFrame:
        """Partition the read by `splits`, falling back to the first integer column, then string lengths."""
        settings = self._settings(name)
        reader = self.spark.read.format("jdbc").options(**settings)
        df = reader.load()
        if self.connections == 1:
            return df
        integer_columns = (
            f.name for f in df.schema if isinstance(f.dataType, IntegralType)
        )
        partition_spec = (
            self.splits.get(name)
            or next(integer_columns, None)
            or self._by_lengths(name, df.schema)
        )
        if isinstance(partition_spec, str):
            column = self.quoted(self._columns(name)[partition_spec.lower()].name)
            bounds_query = (
                f"SELECT MIN({column}), MAX({column}) FROM {self.table(name)}"
            )
            lower_bound, upper_bound = self._integers(bounds_query)
            if lower_bound is not None and lower_bound < upper_bound:
                range_options = {
                    "lowerBound": lower_bound,
                    "upperBound": upper_bound,
                    "partitionColumn": partition_spec,
                }
                return reader.load(
                    **range_options,
                    numPartitions=min(self.connections, upper_bound - lower_bound),
                )
        elif partition_spec:
            options = {key: str(value) for key, value in settings.items()}
            partitioned_df = self.spark.read.jdbc(
                self.url,
                self.table(name),
                predicates=list(partition_spec),
                properties=options,
            )
            return (
                partitioned_df.coalesce(self.connections)
                if len(partition_spec) > self.connections
                else partitioned_df
            )
        return df

    def _by_lengths(self, name: str, schema: StructType) -> list[str]:
        text_columns = [f.name for f in schema if isinstance(f.dataType, StringType)][
            :_MAX_PARTITION_TEXT_COLUMNS
        ]
        length_expr = " + ".join(
            f"COALESCE(LENGTH({self.quoted(column)}), 0)" for column in text_columns
        )
        bucket_expr = f"MOD({length_expr}, {self.connections})"
        try:
            self._execute(f"SELECT {bucket_expr} FROM {self.table(name)} WHERE 1 = 0")
        except Py4JJavaError:
            log.warning(
                "%s is read over one connection; name its splits to use more", name
            )
            return []
        return [f"{bucket_expr} = {bucket}" for bucket in range(self.connections)]

    def _load_once(
        self, name: str, df: DataFrame, load: Callable[[bool], None]
    ) -> None:
        """Load, retrying on a row count mismatch: a task retried after committing inserts duplicates."""
        expected_count = df.count()
        for attempt in range(MAX_LOAD_ATTEMPTS):
            load(attempt > 0)
            (actual_count,) = self._integers(f"SELECT COUNT(*) FROM {self.table(name)}")
            if actual_count == expected_count:
                return
            log.warning(
                "%s holds %d rows in place of %d", name, actual_count, expected_count
            )
        raise IntegrityError(
            f"{name} holds {actual_count} rows in place of {expected_count}."
        )

    def _write(
        self,
        name: str,
        df: DataFrame,
        mode: str,
        defaults: Mapping[str, str] | None = None,
    ) -> None:
        settings = {
            "numPartitions": self.connections,
            **(defaults or {}),
            **self._settings(name),
        }
        df.write.format("jdbc").options(**settings).mode(mode).save()

    def _settings(self, name: str) -> dict[str, str]:
        return {
            "fetchsize": "10000",
            **self.options,
            "url": self.url,
            "dbtable": self.table(name),
        }

    def _columns(self, name: str) -> dict[str, JdbcColumn]:
        """Return a table's column metadata, keyed by lowercase column name."""
        with self._connect() as connection, closing(
            connection.createStatement()
        ) as statement:
            result_set = statement.executeQuery(
                f"SELECT * FROM {self.table(name)} WHERE 1 = 0"
            )
            metadata = result_set.getMetaData()
            getters = (
                metadata.getColumnName,
                metadata.getColumnType,
                metadata.getPrecision,
                metadata.getScale,
            )
            columns = [
                JdbcColumn(
                    *(getter(index) for getter in getters),
                    metadata.isNullable(index) != 0,
                )
                for index in range(1, metadata.getColumnCount() + 1)
            ]
        return {column.name.lower(): column for column in columns}

    def _referring(self, name: str) -> list[str]:
        """Return a table's direct and transitive foreign key dependents, children before parents."""
        with self._connect() as connection:
            metadata = connection.getMetaData()

            def normalize_identifier(identifier: str) -> str:
                if identifier[0] in '"`[':
                    return identifier[1:-1]
                if metadata.storesUpperCaseIdentifiers():
                    return identifier.upper()
                return (
                    identifier.lower()
                    if metadata.storesLowerCaseIdentifiers()
                    else identifier
                )

            def find_dependents(parent: tuple, visited: set[tuple]) -> Iterator[str]:
                foreign_keys = metadata.getExportedKeys(
                    connection.getCatalog(), *parent
                )
                child_tables = []
                while foreign_keys.next():
                    child_tables.append(
                        (
                            foreign_keys.getString("FKTABLE_SCHEM"),
                            foreign_keys.getString("FKTABLE_NAME"),
                        )
                    )
                for child in child_tables:
                    if child not in visited:
                        visited.add(child)
                        yield from find_dependents(child, visited)
                        yield ".".join(self.quoted(part) for part in child if part)

            root_table = (
                connection.getSchema(),
                *map(normalize_identifier, self.table(name).split(".")),
            )[-2:]
            return list(find_dependents(root_table, {root_table}))

    def _execute(self, sql: str) -> None:
        with self._connect() as connection, closing(
            connection.createStatement()
        ) as statement:
            statement.execute(sql)

    def _integers(self, query: str) -> list[int | None]:
        """Run an aggregate query in the database and return its single row as nullable integers."""
        with self._connect() as connection, closing(
            connection.createStatement()
        ) as statement:
            result_set = statement.executeQuery(query)
            result_set.next()
            values = [
                result_set.getString(i + 1)
                for i in range(result_set.getMetaData().getColumnCount())
            ]
        return [None if value is None else int(value) for value in values]

    @property
    def _product(self) -> str:
        return self.url.split(":")[1].lower()

    @property
    def _dialect(self):
        return self.spark._jvm.org.apache.spark.sql.jdbc.JdbcDialects.get(self.url)

    def _connect(self):
        """Connect through Spark's connection factory, so that the same JARs and options apply."""
        jvm = self.spark._jvm
        settings = jvm.PythonUtils.toScalaMap(self._settings("none"))
        options = jvm.org.apache.spark.sql.execution.datasources.jdbc.JDBCOptions(
            settings
        )
        return closing(self._dialect.createConnectionFactory(options).apply(-1))


@contextmanager
def trial_database(spark: SparkSession) -> Iterator[Database]:
    """Create a temporary in-memory Derby database and drop it on exit.

    It is only visible to this process, so it is only suitable for trial runs in local mode.
    """
    if not is_local(spark):
        raise ValueError(
            "Pass a database: a cluster's executors cannot see an in-memory one."
        )
    jvm = spark._jvm
    # Derby would otherwise leave a log file in the working directory.
    jvm.System.setProperty(
        "derby.stream.error.method", "java.io.OutputStream.nullOutputStream"
    )
    url = f"jdbc:derby:memory:tillhouse{uuid4().hex}"
    with closing(
        jvm.java.sql.DriverManager.getConnection(f"{url};create=true")
    ) as connection:
        connection.createStatement().execute(_DISABLE_LOCK_ESCALATION_SQL)
    try:
        yield Database(spark, url)
    finally:
        try:
            jvm.java.sql.DriverManager.getConnection(f"{url};drop=true")
        except Py4JJavaError as error:
            # Derby raises an exception even when the drop succeeds.
            if error.java_exception.getSQLState() != _CONNECTION_FAILURE_STATE:
                raise
