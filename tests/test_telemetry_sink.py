"""Telemetry sent by a stream: one committed outcome for each record, whatever fails."""

from collections import Counter

import pytest

from termica.sources import telemetry, telemetry_sink

SCHEMA = ", ".join(f"{c} string" for c in telemetry_sink.RECORD_COLUMNS)


def start(spark, tmp_path, transport, **how):
    rows = spark.readStream.schema(SCHEMA).parquet(str(tmp_path / "rows"))
    return telemetry_sink.start_telemetry(
        rows, transport, str(tmp_path / "sink"), str(tmp_path / "ck"), {"availableNow": True}, **how
    )


def write(spark, tmp_path, numbers):
    rows = [(f"r{n}", "s", str(n), "A", "bad_json" if n % 5 == 0 else None, "device", "[]") for n in numbers]
    spark.createDataFrame(rows, SCHEMA).repartition(3).write.mode("append").parquet(str(tmp_path / "rows"))


def test_a_failed_task_and_a_retried_batch_leave_one_outcome_each(spark, tmp_path):
    failed = str(tmp_path / "failed")

    class FailsOnce(telemetry.Transport):
        """Breaks the task at one request, the first time only."""

        def send(self, device_ref, request_id, body):
            import os

            if request_id == "r7" and not os.path.exists(failed):
                open(failed, "w").close()
                raise ConnectionError("made up for this test")
            return request_id != "r3", "answer"

    write(spark, tmp_path, range(20))
    with pytest.raises(Exception, match="made up for this test"):
        start(spark, tmp_path, FailsOnce()).awaitTermination()
    assert telemetry_sink.outcomes(spark, str(tmp_path / "sink")).count() == 0
    start(spark, tmp_path, FailsOnce(), max_attempts=2).awaitTermination()

    def check():
        rows = telemetry_sink.outcomes(spark, str(tmp_path / "sink")).collect()
        assert Counter(r.request_id for r in rows) == Counter(f"r{n}" for n in range(20))
        fate = {r.request_id: (r.status, r.attempts) for r in rows}
        assert fate["r5"] == (None, None)
        assert fate["r3"] == (telemetry.DELIVERY_FAILED, 2)
        assert fate["r7"] == (telemetry.DELIVERED, 1)

    check()
    # As if the application had ended before Spark noted that the batch was done.
    for name in ("0", ".0.crc"):
        (tmp_path / "ck" / "commits" / name).unlink()
    start(spark, tmp_path, FailsOnce(), max_attempts=2).awaitTermination()
    check()
