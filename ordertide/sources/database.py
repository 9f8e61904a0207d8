"""JDBC connections to PostgreSQL, or to an embedded Derby database in local mode."""

import os
from collections.abc import Iterator, Mapping
from contextlib import contextmanager
from dataclasses import dataclass, field
from urllib.parse import quote, urlparse

from pyspark.sql import SparkSession

from ordertide.schemas import MAX_CATEGORY_LENGTH
from ordertide.session import is_local

# The environment variables that hold the connection settings.
CONNECTION_ENV_VARS = (
    "POSTGRES_USER",
    "POSTGRES_PASSWORD",
    "POSTGRES_HOST",
    "POSTGRES_PORT",
    "POSTGRES_DB",
)

_TIME_ZONE_SETTING = "spark.sql.session.timeZone"


@dataclass(frozen=True)
class Dialect:
    """Database-specific JDBC driver, column types and SQL behavior."""

    jdbc_class: str
    category_type: str
    text_type: str
    pads_text: bool
    """Whether comparisons ignore trailing spaces, so that ``'a'`` equals ``'a '``."""
    stores_nul: bool
    """Whether text columns can store the NUL character (U+0000)."""
    analyse: str
    """SQL template that collects planner statistics for ``{table}``."""


POSTGRESQL = Dialect(
    jdbc_class="org.postgresql.Driver",
    category_type=f"VARCHAR({MAX_CATEGORY_LENGTH})",
    text_type="TEXT",
    pads_text=False,
    stores_nul=False,
    analyse="ANALYZE {table}",
)
# Derby measures VARCHAR length in UTF-16 code units, and one code point may need two.
DERBY = Dialect(
    jdbc_class="org.apache.derby.jdbc.EmbeddedDriver",
    category_type=f"VARCHAR({2 * MAX_CATEGORY_LENGTH})",
    text_type="CLOB",
    pads_text=True,
    stores_nul=True,
    analyse="CALL SYSCS_UTIL.SYSCS_UPDATE_STATISTICS(CURRENT SCHEMA, UPPER('{table}'), NULL)",
)


@dataclass(frozen=True)
class Database:
    """Database connection settings. Credentials are excluded from the URL and ``repr``."""

    url: str
    dialect: Dialect
    credentials: Mapping[str, str] = field(default_factory=dict, repr=False)

    @classmethod
    def from_environment(
        cls, environment: Mapping[str, str] = os.environ
    ) -> "Database":
        """Configure a PostgreSQL connection from the five ``POSTGRES_*`` environment variables."""
        missing_vars = [name for name in CONNECTION_ENV_VARS if name not in environment]
        if missing_vars:
            raise KeyError(
                f"database settings missing from the environment: {', '.join(missing_vars)}"
            )
        user, password, host, port, db_name = (
            environment[name] for name in CONNECTION_ENV_VARS
        )
        url = f"jdbc:postgresql://{host}:{int(port)}/{quote(db_name, safe='')}"
        credentials = {"user": user, "password": password}
        return cls(
            f"{url}?stringtype=unspecified&reWriteBatchedInserts=true",
            POSTGRESQL,
            credentials,
        )

    @classmethod
    def embedded(cls, spark: SparkSession, db_dir: str) -> "Database":
        """Configure an in-process Derby database in a local directory. No network port is opened.

        Derby can't store timestamps that fall in a DST gap of the JVM time zone, so this sets the
        JVM default to UTC. The Spark session time zone is preserved.
        """
        if not is_local(spark):
            raise RuntimeError(
                f"executors can't reach an embedded database: set {CONNECTION_ENV_VARS}"
            )
        if urlparse(db_dir).scheme not in ("", "file"):
            raise ValueError(f"an embedded database needs a local folder, not {db_dir}")
        path = os.path.abspath(db_dir.removeprefix("file:"))
        os.makedirs(path, exist_ok=True)
        spark.conf.set(_TIME_ZONE_SETTING, spark.conf.get(_TIME_ZONE_SETTING))
        time_zone_class = spark._jvm.java.util.TimeZone
        time_zone_class.setDefault(time_zone_class.getTimeZone("UTC"))
        properties = spark._jvm.System.getProperties()
        properties.putIfAbsent("derby.stream.error.file", f"{path}/derby.log")
        return cls(f"jdbc:derby:{path}/database;create=true", DERBY)

    @classmethod
    def configured_or_embedded(cls, spark: SparkSession, db_dir: str) -> "Database":
        """Use PostgreSQL if any connection variable is set, otherwise embedded Derby in ``db_dir``."""
        if any(name in os.environ for name in CONNECTION_ENV_VARS):
            return cls.from_environment()
        return cls.embedded(spark, db_dir)

    def options(self) -> dict[str, str]:
        """Return connection properties for Spark's JDBC reader and writer."""
        return {"driver": self.dialect.jdbc_class, **self.credentials}

    def execute(self, spark: SparkSession, *statements: str) -> None:
        """Execute the statements atomically in a single transaction."""
        with self._connection(spark) as connection:
            jdbc_statement = connection.createStatement()
            for sql in statements:
                jdbc_statement.executeUpdate(sql)
            connection.commit()

    def has_table(self, spark: SparkSession, name: str) -> bool:
        with self._connection(spark) as connection:
            metadata = connection.getMetaData()
            stored_name = (
                name.upper() if metadata.storesUpperCaseIdentifiers() else name
            )
            result_set = metadata.getTables(
                None, connection.getSchema(), stored_name, None
            )
            while result_set.next():
                if result_set.getString("TABLE_NAME") == stored_name:
                    return True
            return False

    @contextmanager
    def _connection(self, spark: SparkSession) -> Iterator:
        properties = spark._jvm.java.util.Properties()
        for name, value in self.credentials.items():
            properties.setProperty(name, value)
        connection = getattr(spark._jvm, self.dialect.jdbc_class)().connect(
            self.url, properties
        )
        try:
            connection.setAutoCommit(False)
            yield connection
        finally:
            try:
                connection.rollback()
            finally:
                connection.close()
