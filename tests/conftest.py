import pytest

from holdback.session import create_session


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    """Create a local SparkSession in a daylight saving time zone, since results must be time zone independent."""
    spark_conf = {
        "spark.master": "local[*]",
        "spark.driver.memory": "3g",
        "spark.driver.extraJavaOptions": "-XX:+UseParallelGC",
        "spark.buffer.pageSize": "2m",
        "spark.sql.shuffle.partitions": "8",
        "spark.sql.session.timeZone": "America/New_York",
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        "spark.ui.enabled": "false",
        "spark.ui.showConsoleProgress": "false",
    }
    session = create_session("holdback tests", spark_conf)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture
def many_slices(spark):
    """Disable AQE partition coalescing so that small shuffles span multiple partitions, as large ones do."""
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    yield
    spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
