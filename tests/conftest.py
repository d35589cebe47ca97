import math
import os
from contextlib import contextmanager

import pytest

from tests.helpers import write_parquet
from tests.sample_logs import make_edge_case_logs
from worthline.ml.design import Design
from worthline.ml.histograms import BinnedRows
from worthline.operators import joins
from worthline.queries.inputs import materialize_features
from worthline.session import build_session
from worthline.sources import batch_tables
from worthline.sources.schemas import LOG_SCHEMAS
from worthline.sources.tables import LOG_TABLES, read_features


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    settings = {
        "spark.sql.shuffle.partitions": "8",
        # A time zone with DST exposes timestamp arithmetic that does not use wall-clock time.
        "spark.sql.session.timeZone": "America/New_York",
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
    }
    session = build_session("local[*]", settings)
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def small_data():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")


@pytest.fixture(scope="session")
def medium_data():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def odd_data(spark, tmp_path_factory):
    """Return a data directory containing the typed logs from ``make_edge_case_logs``."""
    data_dir = tmp_path_factory.mktemp("odd")
    for table, rows, schema in zip(LOG_TABLES, make_edge_case_logs(), LOG_SCHEMAS):
        write_parquet(data_dir / f"{table}.parquet", rows, schema)
    return str(data_dir)


@pytest.fixture(scope="session")
def features_path(spark, small_data):
    return materialize_features(spark, small_data)


@pytest.fixture(scope="session")
def features(spark, features_path):
    return read_features(spark, features_path)


@pytest.fixture(scope="session")
def design(features):
    return Design(features)


@pytest.fixture(scope="session")
def labelled(design):
    """Map each target to a pandas DataFrame of its labelled rows, sorted by ``uid``."""
    pdf = design.rows.toPandas().sort_values("uid")
    return {
        target: group.reset_index(drop=True) for target, group in pdf.groupby("target")
    }


class PassRecorder(list):
    """Records the requests made in each boosting pass."""

    limit = math.inf

    @contextmanager
    def stopping_after(self, n_passes):
        """Allow ``n_passes`` more passes, then raise ``InterruptedError``. Reset on exit."""
        self.limit = len(self) + n_passes
        try:
            yield
        finally:
            self.limit = math.inf
            self.clear()


@pytest.fixture
def passes(monkeypatch):
    recorder = PassRecorder()
    original_tally = BinnedRows.tally

    def spy_tally(rows, requests):
        if len(recorder) >= recorder.limit:
            raise InterruptedError
        recorder.append(requests)
        return original_tally(rows, requests)

    monkeypatch.setattr(BinnedRows, "tally", spy_tally)
    return recorder


@pytest.fixture
def history_reads(monkeypatch):
    """Record the row count of each customer history read, using a small bucket size."""
    row_counts = []
    original_read = batch_tables.BucketedTable.read

    def spy_read(table, *args, **kwargs):
        df = original_read(table, *args, **kwargs)
        if table.path.endswith("history"):
            row_counts.append(df.count())
        return df

    monkeypatch.setattr(batch_tables, "ROWS_PER_BUCKET", 40)
    monkeypatch.setattr(batch_tables.BucketedTable, "read", spy_read)
    return row_counts


@pytest.fixture
def as_if_huge(spark, monkeypatch):
    """Simulate large inputs: lower skew thresholds, disable broadcasts and partition coalescing."""
    monkeypatch.setattr(joins, "ROWS_PER_SLICE", 8)
    monkeypatch.setattr(joins, "PROBES_PER_SLICE", 8)
    monkeypatch.setattr(joins, "MAX_BROADCAST_ROWS", 0)
    settings = {
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
    }
    for name, value in settings.items():
        spark.conf.set(name, value)
    yield
    for name in settings:
        spark.conf.unset(name)
