"""Customer records of one person that share no email address, found by probabilistic record linkage.

Records are compared when they have the same phone ending or the same email name, the part before the
last ``@``. Each pair then shows a pattern of agreements: name equal, similar or different; email name
and phone ending equal or not; anything missing counts for neither side. How often unrelated people
agree by chance follows from how common the values are. How often records of one person agree is
learned from the compared pairs by expectation-maximisation. Both together give the probability that a
pair is one person.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerwise.functions import PLACEHOLDER_EMAIL, is_unicode_blank
from ledgerwise.operators.joins import bounded_broadcast
from ledgerwise.operators.ranking import global_position
from ledgerwise.session import checkpoint_root

# Digits at the end of a phone that stay the same however its country and area are written.
PHONE_ENDING = 7
# Edits up to which two names count as similar.
SIMILAR_EDITS = 2
# A value that more records share says little by itself; such records must also agree on the beginning
# of the name, by as many letters as it takes.
CROWDED = 50
NAME_BEGINNINGS = (3, 6, 10)

# Levels per field: 0 missing on either side, 1 different, 2 equal and, for names, 3 similar.
_FIELDS = ("name", "mailbox", "ending")
_LEVELS = 4


def _comparable(records: DataFrame) -> DataFrame:
    """Normalised fields; NULL where a record has nothing to compare."""
    email = F.lower(F.trim("email"))
    ending = F.when(F.length("phone") >= PHONE_ENDING, F.substring("phone", -PHONE_ENDING, PHONE_ENDING))
    usable = ~is_unicode_blank("email") & (email != PLACEHOLDER_EMAIL) & email.contains("@")
    return records.select(
        "customer_id",
        F.when(~is_unicode_blank("full_name"), F.lower(F.trim("full_name"))).alias("name"),
        F.when(usable, F.regexp_replace(email, "@[^@]*$", "")).alias("mailbox"),
        ending.alias("ending"),
        F.when(email != PLACEHOLDER_EMAIL, email).alias("email"),
    )


def _blocks(records: DataFrame) -> DataFrame:
    """Each record once per value that it is compared on, as ``block``."""
    values = F.array(F.concat(F.lit("m"), "mailbox"), F.concat(F.lit("p"), "ending"))
    open_blocks = records.select("*", F.explode(F.array_compact(values)).alias("block"))
    settled = []
    for letters in NAME_BEGINNINGS:
        crowded = open_blocks.groupBy("block").agg(F.count(F.lit(1)).alias("n")).where(F.col("n") > CROWDED).select("block")
        crowded = bounded_broadcast(crowded, materialize=True)
        settled.append(open_blocks.join(crowded, "block", "left_anti").select(*records.columns, "block"))
        open_blocks = open_blocks.join(crowded, "block", "left_semi")
        beginning = F.coalesce(F.substring("name", 1, letters), F.lit(""))
        # The value stays in front, so blocks of different values never meet.
        open_blocks = open_blocks.select(*records.columns, F.concat_ws("\n", F.substring_index("block", "\n", 1), beginning).alias("block"))
    for other in settled:
        open_blocks = open_blocks.unionByName(other)
    return open_blocks


def _level(field: str) -> Column:
    a, b = F.col(f"a.{field}"), F.col(f"b.{field}")
    level = F.when(a.isNull() | b.isNull(), 0).when(a == b, 2)
    if field == "name":
        level = level.when(F.levenshtein(a, b, SIMILAR_EDITS) >= 0, 3)
    return level.otherwise(1).alias(field)


def _patterns(pairs: DataFrame) -> np.ndarray:
    """Rows of three levels and the number of pairs that show them."""
    found = pairs.groupBy(*_FIELDS).agg(F.count(F.lit(1)).alias("n")).orderBy(*_FIELDS).collect()
    return np.array([tuple(r) for r in found], dtype=np.int64).reshape(-1, len(_FIELDS) + 1)


def _chance_agreement(records: DataFrame) -> np.ndarray:
    """Probability of each level, per field, for two records of different people.

    Equal values follow from their frequencies. Similar names are counted between neighbours in an
    arbitrary order, which are unrelated.
    """
    chance = np.zeros((len(_FIELDS), _LEVELS))
    for k, field in enumerate(_FIELDS):
        counts = records.where(F.col(field).isNotNull()).groupBy(field).agg(F.count(F.lit(1)).cast("double").alias("n"))
        n, same = counts.agg(F.sum("n"), F.sum(F.col("n") * (F.col("n") - 1))).first()
        chance[k, 2] = max(same or 0, 1) / max((n or 0) * ((n or 0) - 1), 2)
    placed = global_position(records.select("name"), [F.xxhash64("name"), F.col("name")], "place").checkpoint()
    # Neighbours have equal names or unlike hashes, so equal ones are left to the frequencies.
    moved = placed.select(F.explode(F.array(*[F.col("place") + k for k in range(1, 5)])).alias("place"), "name")
    near = _patterns(
        placed.alias("a").join(moved.alias("b"), "place").select(_level("name"), F.lit(0).alias("m"), F.lit(0).alias("e")).toDF(*_FIELDS)
    )
    counts = {level: n for level, _, _, n in near.tolist()}
    chance[0, 3] = (counts.get(3, 0) + 0.5) / (counts.get(3, 0) + counts.get(1, 0) + 1)
    chance[:, 1] = np.maximum(1 - chance[:, 2:].sum(axis=1), 1e-9)
    return chance


def learn_match_probabilities(patterns: np.ndarray, chance: np.ndarray, total: int, steps: int = 100) -> np.ndarray:
    """Probability of a match for each row of ``patterns``, by expectation-maximisation.

    Pairs that were not compared count as no matches. ``total`` is the number of records.
    """
    levels, n = patterns[:, :-1], patterns[:, -1].astype(float)
    pairs = max(total * (total - 1) / 2, 1)
    agree = np.tile([0.0, 0.1, 0.6, 0.3], (len(_FIELDS), 1))
    agree[1:] = [0.0, 0.2, 0.8, 0.0]
    matches = 0.05 * total
    known = levels > 0
    rows = np.arange(len(_FIELDS))
    probability = np.zeros(len(n))
    for _ in range(steps):
        with np.errstate(divide="ignore"):
            weight = np.where(known, np.log(agree[rows, levels]) - np.log(np.maximum(chance[rows, levels], 1e-12)), 0).sum(axis=1)
        odds = np.exp(np.clip(weight, -50, 50)) * matches / pairs
        probability = odds / (1 + odds)
        share = probability * n
        matches = min(max(share.sum(), 1e-3), pairs / 2)
        for k in rows:
            seen = np.bincount(levels[:, k], share, _LEVELS)[1:]
            allowed = np.array([1, 1, k == 0])
            agree[k, 1:] = (seen + 0.1 * allowed) / (seen.sum() + 0.1 * allowed.sum())
    return probability


def link_customer_records(records: DataFrame, least: float = 0.5) -> DataFrame:
    """Pairs of ``records`` that are one person with a probability of at least ``least``.

    ``records`` has a unique customer_id, full_name, email and phone digits. Pairs with the same email
    are left out, whatever its case and padding, unless it is the placeholder. A person with n records
    gives up to n * (n - 1) / 2 pairs.
    """
    spark = records.sparkSession
    checkpoint_root(spark)
    compared = _comparable(records).checkpoint()
    total = compared.count()
    blocks = _blocks(compared)
    pairs = (
        blocks.alias("a")
        .join(blocks.alias("b"), "block")
        .where("a.customer_id < b.customer_id")
        .select(
            F.col("a.customer_id").alias("customer_id"),
            F.col("b.customer_id").alias("other_customer_id"),
            *[_level(field) for field in _FIELDS],
            F.coalesce(F.col("a.email") == F.col("b.email"), F.lit(False)).alias("same_email"),
        )
        .distinct()
        .checkpoint()
    )
    patterns = _patterns(pairs)
    probability = learn_match_probabilities(patterns, _chance_agreement(compared), total)
    judged = [(*map(int, p[:-1]), float(x)) for p, x in zip(patterns, probability, strict=True) if x >= least]
    schema = ", ".join(f"{field} int" for field in _FIELDS) + ", match_probability double"
    verdicts = F.broadcast(spark.createDataFrame(judged, schema))  # one row per pattern
    return pairs.where("not same_email").join(verdicts, list(_FIELDS)).select("customer_id", "other_customer_id", "match_probability")
