import pytest
from pyspark.sql import SparkSession

from curbline.session import SPARK_SETTINGS
from curbline.workspace import BROADCAST_LIMIT_SETTING
from tests import odd_city
from tests.support import get_sample_data_dir


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    """Create a session in a daylight saving time zone, since results must not depend on the session time zone."""
    session = (
        SparkSession.builder.master("local[*]")
        .config(map=SPARK_SETTINGS)
        .config("spark.checkpoint.dir", str(tmp_path_factory.mktemp("shared")))
        .config("spark.driver.memory", "6g")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.sql.codegen.cache.maxEntries", "2000")
        .config("spark.sql.session.timeZone", "America/New_York")
        .config("spark.ui.showConsoleProgress", "false")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def cramped_spark(spark):
    """Create a session that forces large-data code paths: no broadcasts or partition coalescing, tiny Arrow batches."""
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "3")
    session.conf.set(BROADCAST_LIMIT_SETTING, "0")
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    return session


@pytest.fixture(params=["spark", "cramped_spark"])
def either_spark(request):
    return request.getfixturevalue(request.param)


@pytest.fixture(scope="session")
def supplied():
    return get_sample_data_dir("sf0.01")


@pytest.fixture(scope="session")
def odd(spark, tmp_path_factory):
    return odd_city.write(tmp_path_factory.mktemp("odd"))


@pytest.fixture(params=["supplied", "odd"])
def either_folder(request):
    return request.getfixturevalue(request.param)
