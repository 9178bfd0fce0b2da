"""A prepared student table that is saved once and used by every later job on the same data.

Training, back-tests and charts all start from the trimmed, z-scored rows. The first job
prepares and saves them with a fingerprint of the source files; later ones find the saved
table by that fingerprint and read no raw row. Once a source file is added, removed or
replaced, the fingerprint differs and the next job prepares anew.
"""

from __future__ import annotations

import hashlib
import json
from collections.abc import Sequence
from dataclasses import asdict, dataclass

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gradewise.operators.cleaning import ScalerColumn
from gradewise.plans.preparation import Preparation
from gradewise.plans.student_jobs import prepare
from gradewise.session import stable_path
from gradewise.sources.tables import STUDENT_TABLE, table_path

# Saved tables with another layout or other preparation rules must not be taken for these.
RULES = "trimmed by exact quartiles, z-scored, 1"


@dataclass(frozen=True)
class PreparedTable:
    """Saved prepared rows with the facts that models are stored with."""
    zscored: DataFrame
    scaler: list[ScalerColumn]
    flipped: bool
    original: str
    measures: list[str]

    @property
    def trimmed(self) -> DataFrame:
        """The rows without their z-scores."""
        return self.zscored.drop(*[s.column + "_z" for s in self.scaler])


def source_fingerprint(spark: SparkSession, path: str) -> str:
    """A digest of the names, sizes and modification times of the files below ``path``.

    Spark lists the files; none is opened.
    """
    files = spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(path)
    facts = files.agg(F.count("path").alias("n"), F.sum("length").alias("bytes"), F.max("modificationTime").alias("last"),
                      F.bit_xor(F.xxhash64("path", "length", "modificationTime")).alias("mix")).first()
    return hashlib.sha256(repr((RULES, *facts)).encode()).hexdigest()[:24]


def prepared(spark: SparkSession, data_dir: str, store: str | None = None) -> PreparedTable:
    """The prepared student table of ``data_dir``: found in ``store``, or prepared and saved there.

    ``store`` is a folder that outlives the session where jobs of several sessions share it;
    by default it lies in the session's shared folder. It keeps one table per state of the
    source. The facts are written after the rows, so a table whose writing was cut short is
    not taken for a whole one, but written again.
    """
    folder = (f"{store or stable_path(spark, 'prepared_students', data_dir)}/"
              f"{source_fingerprint(spark, table_path(data_dir, STUDENT_TABLE))}")
    found = load_prepared(spark, folder)
    if found is None:
        save_prepared(prepare(spark, data_dir), folder)
        found = load_prepared(spark, folder)
    return found


def save_prepared(prep: Preparation, folder: str) -> None:
    """Write the key, group and numeric columns with their z-scores, then the facts."""
    facts = {"scaler": [asdict(s) for s in prep.scaler], "flipped": prep.flipped, "original": prep.original,
             "measures": prep.measures}
    prep.zscored_measures().write.mode("overwrite").parquet(f"{folder}/rows")
    prep.raw.sparkSession.createDataFrame([(json.dumps(facts),)], "facts string").write.mode("overwrite").parquet(
        f"{folder}/facts")


def load_prepared(spark: SparkSession, folder: str) -> PreparedTable | None:
    """The table saved in ``folder``, or None if there is no whole one."""
    try:
        facts = json.loads(spark.read.parquet(f"{folder}/facts").first()["facts"])
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return None
    return PreparedTable(spark.read.parquet(f"{folder}/rows"), [ScalerColumn(**s) for s in facts["scaler"]],
                         facts["flipped"], facts["original"], facts["measures"])


def scaling(table: PreparedTable | Preparation, inputs: Sequence[str]) -> tuple[list[float | None], list[float]]:
    """Means and standard deviations of the inputs, in their order."""
    known = {s.column: s for s in table.scaler}
    return [known[c].mean for c in inputs], [known[c].std for c in inputs]
