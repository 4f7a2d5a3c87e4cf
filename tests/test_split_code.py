"""Check that row-level loads keep generated code JIT-compilable in any session without changing its config."""

from tests.helpers import record, write_source_parquet
from tidesift.plans.destination import Destination
from tidesift.sinks.targets import ParquetTarget
from tidesift.streaming.arrivals import Arrivals
from tidesift.streaming.ingest import stream_ingest

HUGE_METHOD_LIMIT_KEY = "spark.sql.codegen.hugeMethodLimit"


class SpyTarget(ParquetTarget):
    """Parquet target that records the ``hugeMethodLimit`` in effect during a write."""

    def append(self, df, load_id: str) -> int:
        self.limit = df.sparkSession.conf.get(HUGE_METHOD_LIMIT_KEY)
        return super().append(df, load_id)


def test_stream_sets_huge_method_limit_without_modifying_caller_session(
    spark, tmp_path
):
    session = spark.newSession()
    source = write_source_parquet(tmp_path / "in", [record(0)])
    target = SpyTarget(session, str(tmp_path / "target"))
    stream_source = Arrivals(
        source, session.read.parquet(source).schema, str(tmp_path / "checkpoint")
    )
    stream_ingest(
        session, stream_source, Destination.under(session, str(tmp_path), target)
    ).awaitTermination()
    assert (
        target.limit == "8000" and session.conf.get(HUGE_METHOD_LIMIT_KEY, None) is None
    )
