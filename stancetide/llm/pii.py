"""Pseudonymization of PII and secrets with consistent surrogates, entirely in the JVM.

Each distinct entity in the corpus maps to one unique surrogate that never collides with an
original value, so entities stay distinguishable without being identified. Only texts that contain
an entity are shuffled.
"""

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stancetide.llm import surrogates
from stancetide.llm.corpus import filter_without_pushdown, sanitize_text
from stancetide.llm.pii_detection import has_entity, split_at_entities
from stancetide.operators.skew import HotKeys
from stancetide.sources.scratch import materialize, materialize_and_count

_SPANS_TYPE = "array<struct<kind: string, start: bigint, end: bigint>>"
_ATTEMPTS_PER_RETRY = 8
_MAX_ATTEMPTS = 400


def replace_pii(docs: DataFrame, key: bytes) -> DataFrame:
    """Replace PII in `text` with surrogates and add their locations as `pii_spans`.

    Each span has a `kind` and a half-open range of code points in the new text. Surrogates preserve
    the entity's format, script and, for names, gender. The result is deterministic for a given
    corpus and secret `key`. Texts without entities are unchanged, including null and empty ones.
    Ids are ignored, and all rows are returned, including duplicates.

    The original values remain in the shared scratch directory, and query plans expose the key, so
    secure both as you would the input.
    """
    if not key:
        raise ValueError("the key must not be empty")
    other_columns = F.struct("*").withField("text", F.lit(""))
    text = sanitize_text()
    pii_docs = materialize(
        filter_without_pushdown(docs, has_entity(text))
        .select(other_columns.alias("row"), F.inline(F.array(split_at_entities(text))))
        .withColumn("number", F.monotonically_increasing_id())
    )
    segments = F.zip_with(
        "gaps", "edits.mention", lambda gap, mention: F.concat_ws("", gap, mention)
    )
    rewritten_docs = pii_docs.join(_build_edits(pii_docs, key), "number").select(
        F.col("row")
        .withField("text", F.array_join(segments, ""))
        .withField(
            "pii_spans", F.filter("edits.span", lambda span: span["kind"].isNotNull())
        )
        .alias("row")
    )
    empty_spans = F.array().cast(_SPANS_TYPE)
    unchanged_docs = filter_without_pushdown(docs, ~has_entity(text)).withColumn(
        "pii_spans", empty_spans
    )
    return unchanged_docs.union(rewritten_docs.select("row.*"))


def assign_surrogates(entities: DataFrame, key: bytes) -> DataFrame:
    """Assign a unique `surrogate` to each distinct `entity`.

    Each input row has an `entity` (a struct of `kind` and `identity`) and a `style`. A candidate is
    rejected if it is an original value or already assigned. When entities collide on a candidate,
    the smallest entity gets it, and the rest retry with a growing candidate space until all are
    assigned. Only IPv4 addresses can be exhausted, in which case the job fails rather than reuse one.
    """
    kind = F.col("entity.kind")
    pending = entities.select("entity", "style")
    assigned_batches = []
    attempts = range(1)
    while attempts.start < _MAX_ATTEMPTS:
        reserved = reduce(
            DataFrame.union,
            (batch.select("candidate") for batch in assigned_batches),
            entities.select(F.col("entity").alias("candidate")),
        )
        candidate_value = surrogates.generate_candidate(
            key, kind, F.col("entity.identity"), F.col("style"), F.col("attempt")
        )
        candidates = pending.withColumn(
            "attempt", F.explode(F.lit(list(attempts)))
        ).select(
            "entity",
            "attempt",
            F.struct(kind, candidate_value.alias("identity")).alias("candidate"),
        )
        accepted = materialize(
            materialize(candidates)
            .join(reserved, "candidate", "left_anti")
            .groupBy("entity")
            .agg(F.min_by("candidate", "attempt").alias("candidate"))
            .groupBy("candidate")
            .agg(F.min("entity").alias("entity"))
        )
        assigned_batches.append(accepted)
        pending, pending_count = materialize_and_count(
            pending.join(accepted, "entity", "left_anti")
        )
        if not pending_count:
            assignments = reduce(DataFrame.union, assigned_batches)
            return assignments.select(
                "entity", F.col("candidate.identity").alias("surrogate")
            )
        attempts = range(attempts.stop, attempts.stop + _ATTEMPTS_PER_RETRY)
    raise ValueError(f"no unused surrogate is left for {pending_count} entities")


def _build_edits(pii_docs: DataFrame, key: bytes) -> DataFrame:
    """Return the ordered `edits` (replacement `mention` and its `span`) for each text `number`."""
    kind, value = F.col("kind"), F.col("value")
    gap_lengths = F.transform("gaps", lambda gap: F.length(gap)).alias("gap")
    mentions, mention_count = materialize_and_count(
        pii_docs.select("number", F.posexplode(F.arrays_zip("mentions", gap_lengths)))
        .select("number", "pos", "col.gap", "col.mentions.*")
        .filter("lead IS NOT NULL")
        .withColumn(
            "entity",
            F.struct(
                kind, surrogates.canonicalize_entity(kind, value).alias("identity")
            ),
        )
    )
    aggregations = F.min("style").alias("style"), F.count("*").alias("mentions")
    entities = materialize(mentions.groupBy("entity").agg(*aggregations))
    hot_keys = HotKeys.counted(entities, "entity", "mentions", mention_count)
    assignments = assign_surrogates(entities.filter("entity.kind IS NOT NULL"), key)
    replacements = hot_keys.lookup(mentions, assignments, by=["number", "pos"]).fillna(
        {"surrogate": ""}
    )

    doc_window = Window.partitionBy("number").orderBy("pos")
    end = F.sum(F.col("gap") + F.length("lead") + F.length(value)).over(doc_window)
    span = F.struct(kind, (F.col("end") - F.length(value)).alias("start"), "end")
    edit = F.struct("pos", F.concat("lead", value).alias("mention"), span.alias("span"))
    return (
        replacements.withColumn(
            "value", surrogates.format_surrogate(kind, value, F.col("surrogate"))
        )
        .withColumn("end", end)
        .groupBy("number")
        .agg(F.sort_array(F.collect_list(edit)).alias("edits"))
    )
