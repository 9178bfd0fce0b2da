"""Continuous scoring of typed score requests as they arrive.

Requests are read as a stream; the model is read once and its parameters
become literals, so scoring is a stateless projection. Retries are identical
copies of a request, so a request id is scored the first time it is seen. No
watermark bounds that memory: files of a backlog may be read in any order, and
a request that arrives late must still be scored. The state is one id per
request; for very many of them, run the session with the RocksDB state store
provider. Results go to a Parquet table through the exactly-once file sink,
with progress in a checkpoint, so a restart neither loses nor repeats a request.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from gradewise.operators.scoring import score_requests
from gradewise.plans.model_jobs import scoring_model
from gradewise.session import scratch_path
from gradewise.sources.models import StoredModel
from gradewise.sources.tables import REQUEST_TABLE
from gradewise.streaming.student_streams import table_stream

def request_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """The request table under ``data_dir`` read as a stream."""
    return table_stream(spark, data_dir, REQUEST_TABLE)


def start_request_scoring(requests: DataFrame, model: StoredModel, output: str,
                          checkpoint: str, available_now: bool = True,
                          interval: str = "1 minute") -> StreamingQuery:
    """Score each distinct request once and append (RequestId, ReceivedAt, is_valid, score)."""
    scored = score_requests(requests.dropDuplicates(["RequestId"]), model, keep=["RequestId", "ReceivedAt"])
    writer = (scored.writeStream.outputMode("append").format("parquet")
              .option("checkpointLocation", checkpoint))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(
        processingTime=interval)
    return writer.start(output)


def score_grade_requests_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drain the request stream through scoring with the stored model; return the output table."""
    model = scoring_model(spark, data_dir)
    work = scratch_path(spark, "request_scoring_stream")
    query = start_request_scoring(request_stream(spark, data_dir), model, f"{work}/output",
                                  f"{work}/checkpoint")
    query.awaitTermination()
    return spark.read.parquet(f"{work}/output").select("RequestId", "ReceivedAt", "is_valid",
                                                        "score")
