"""A register of products, producers, shops and cashiers, kept up to date from
what transaction documents say about them.

Every micro-batch adds its mentions to the stored rows of what it mentions.
The latest record decides the names, also when it arrives before older ones.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillflow.functions.json_checks import parse_document, variant_int64, variant_string
from tillflow.streaming.replay import run_to_end
from tillflow.streaming.tables import SeenSeqs, StateTable

REGISTER = "kind STRING, id BIGINT, name STRING, surname STRING, records BIGINT, last_seq BIGINT"
_NAMES = "struct(name, surname)"


def _mention(kind: str, thing: Column, place: Column) -> Column:
    """What a JSON object says about itself; ``place`` orders the mentions of a
    record."""

    def field(name: str) -> Column:
        return F.try_variant_get(thing, f"$.{name}", "variant")

    surname = variant_string(field("surname")) if kind == "cashier" else F.lit(None).cast("string")
    return F.struct(F.lit(kind).alias("kind"), variant_int64(field("ID")).alias("id"), variant_string(field("name")).alias("name"),
                    surname.alias("surname"), place.cast("int").alias("place"))


def mentions(records: DataFrame) -> DataFrame:
    """``(seq, kind, id, name, surname)``: what each record mentions, once each.

    Any record counts that is one JSON object.  A mention needs a string name
    and a number that fits 64 bits; the last one in a record counts."""
    docs = records.select("seq", parse_document(F.col("value")).alias("p"))
    docs = docs.select("seq", F.when(F.col("p.is_object"), F.col("p.doc")).alias("doc"))
    products = F.coalesce(F.try_variant_get("doc", "$.products", "array<variant>"), F.array().cast("array<variant>"))
    found = F.concat(
        F.transform(products, lambda x, i: _mention("product", x, i)),
        F.transform(products, lambda x, i: _mention("producer", F.try_variant_get(x, "$.producer", "variant"), i)),
        F.array(*(_mention(k, F.try_variant_get("doc", f"$.{k}", "variant"), F.lit(0)) for k in ("shop", "cashier"))),
    )
    each = docs.select("seq", F.explode_outer(found).alias("m")).select("seq", "m.*").where("id IS NOT NULL AND name IS NOT NULL")
    last = each.groupBy("seq", "kind", "id").agg(F.max_by(F.expr(_NAMES), "place").alias("last"))
    return last.select("seq", "kind", "id", "last.*")


class Register:
    """The stored register below ``folder``."""

    def __init__(self, spark, folder: str) -> None:
        self.table = StateTable(spark, f"{folder}/register", REGISTER, ["kind", "id"])
        self.seen = SeenSeqs(spark, f"{folder}/seen")

    def add(self, batch: DataFrame, batch_id: int) -> None:
        """Add a micro-batch of records; each ``seq`` counts once for good."""
        found = mentions(self.seen.new(batch.select("seq", "value"), batch_id))
        rows = found.select("kind", "id", "name", "surname", F.lit(1).cast("long").alias("records"), F.col("seq").alias("last_seq"))
        rows = self._merged(rows.withColumn("_new", F.lit(True)))
        if batch_id:
            before = self.table.before(batch_id).withColumn("_new", F.lit(False))
            rows = self._merged(before.unionByName(rows)).where("_new")
        self.table.write(batch_id, rows.drop("_new"))
        self.seen.add(batch, batch_id)

    @staticmethod
    def _merged(rows: DataFrame) -> DataFrame:
        one = rows.groupBy("kind", "id").agg(
            F.max_by(F.expr(_NAMES), "last_seq").alias("last"), F.sum("records").alias("records"),
            F.max("last_seq").alias("last_seq"), F.max("_new").alias("_new"))
        return one.select("kind", "id", "last.*", "records", "last_seq", "_new")

    def publish(self, path: str) -> DataFrame:
        """Write the register as it stands to a new table, one row per kind and
        id, and return that."""
        changes = self.table.spark.read.schema(REGISTER + ", version INT").parquet(f"{self.table.folder}/changes")
        last = F.max_by(F.struct("name", "surname", "records", "last_seq"), "version").alias("last")
        changes.groupBy("kind", "id").agg(last).select("kind", "id", "last.*").write.parquet(path)
        return self.table.spark.read.schema(REGISTER).parquet(path)


def register_stream(stream: DataFrame, out: str, checkpoint: str) -> Register:
    """Keep the register below ``out`` up to date with a stream of records."""
    register = Register(stream.sparkSession, out)
    run_to_end(stream.writeStream.foreachBatch(register.add), checkpoint)
    return register
