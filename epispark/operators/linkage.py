"""Find registry rows that describe the same patient without using the id.

Rows are reduced to profiles of what seldom changes about a patient.  Profiles
that share one of several combinations of fields are compared field by field:
agreement speaks for one patient the more, the rarer it is between strangers,
and disagreement speaks against it (Fellegi and Sunter, 1969).  Profiles whose
evidence outweighs the odds of meeting a stranger are linked, and whatever is
linked, directly or through others, is one person.
"""

from __future__ import annotations

import math
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from epispark.session import new_run_dir

# How often two rows of one patient agree in a field that both fill.
AGREEMENT = 0.95
FIELDS = [
    "age", "gender", "cancer_type", "cancer_stage", "diagnosis_date", "treatment_type", "covid19_positive",
    "covid19_date", "covid19_severity", "country", "region", "data_source",
]
# Profiles are compared if they agree in all fields of any of these.
BLOCKS = [
    ("diagnosis_date", "age", "cancer_type"),
    ("diagnosis_date", "data_source", "gender"),
    ("covid19_date", "age", "data_source"),
]


def _profile(patients: DataFrame) -> DataFrame:
    """Rows with their fields folded, and `profile`, a number for what they
    say about the patient."""
    folded = {name: F.lower(F.trim(F.col(name).cast("string"))) for name in FIELDS}
    folded["gender"] = F.substring(folded["gender"], 1, 1)
    columns = [F.when(c != "", c).alias(f"f_{name}") for name, c in folded.items()]
    rows = patients.select("patient_id", "updated_at", *columns)
    return rows.withColumn("profile", F.xxhash64(F.to_json(F.struct(*[f"f_{name}" for name in FIELDS]))))


def _evidence(profiles: DataFrame) -> tuple[dict[str, tuple[float, float]], float]:
    """Bits for and against one patient per field, and the bits needed."""
    n = profiles.count()
    weights = {}
    for name in FIELDS:
        counts = profiles.filter(F.col(f"f_{name}").isNotNull()).groupBy(f"f_{name}").count()
        total, squares = counts.agg(F.sum("count"), F.sum(F.col("count").cast("double") ** 2)).first()
        # The chance that two rows of different patients agree.
        chance = min(max((squares or 0) / max(total or 0, 1) ** 2, 1e-12), AGREEMENT)
        weights[name] = math.log2(AGREEMENT / chance), math.log2((1 - AGREEMENT) / max(1 - chance, 1 - AGREEMENT))
    return weights, math.log2(max(n, 2))


def _links(profiles: DataFrame) -> DataFrame:
    """Pairs of profiles held to be one patient: a, b."""
    weights, needed = _evidence(profiles)
    names = [f"f_{name}" for name in FIELDS]
    pairs = []
    for block in BLOCKS:
        keyed = profiles.filter(reduce(lambda x, y: x & y, (F.col(f"f_{name}").isNotNull() for name in block)))
        key = [f"f_{name}" for name in block]
        other = keyed.select(*key, F.col("profile").alias("b"), *[F.col(c).alias(f"o{c}") for c in names if c not in key])
        sides = keyed.withColumnRenamed("profile", "a").join(other, key).filter(F.col("a") < F.col("b"))
        score = F.lit(0.0)
        for name, (agree, differ) in weights.items():
            mine = F.col(f"f_{name}")
            theirs = mine if name in block else F.col(f"of_{name}")
            score = score + F.coalesce(F.when(mine == theirs, F.lit(agree)).when(mine != theirs, F.lit(differ)), F.lit(0.0))
        pairs.append(sides.filter(score >= needed).select("a", "b"))
    return reduce(DataFrame.union, pairs).distinct()


def _persons(links: DataFrame, folder: str) -> DataFrame:
    """Every linked profile with the least profile it is connected to: profile,
    person.  Each step passes on the least number known to the neighbours."""
    spark = links.sparkSession
    links.select("a", "b").union(links.select("b", "a")).write.parquet(f"{folder}/links")
    both = spark.read.parquet(f"{folder}/links")
    labels = both.groupBy("a").agg(F.min("b").alias("b")).select(F.col("a").alias("profile"), F.least("a", "b").alias("person"))
    step = 0
    while True:
        labels.write.parquet(f"{folder}/labels-{step}")
        labels = spark.read.parquet(f"{folder}/labels-{step}")
        near = both.join(labels, both["b"] == labels["profile"]).groupBy("a").agg(F.min("person").alias("near"))
        following = labels.join(near, labels["profile"] == near["a"]).select("profile", "person", F.least("person", "near").alias("least"))
        if following.filter(F.col("least") < F.col("person")).isEmpty():
            return labels
        labels, step = following.select("profile", F.col("least").alias("person")), step + 1


def link_patient_rows(patients: DataFrame) -> DataFrame:
    """One row per distinct registry row: patient_id, updated_at and person, a
    number that the rows of one patient share."""
    spark = patients.sparkSession
    folder = new_run_dir(spark, "patient-links")
    _profile(patients.distinct()).write.parquet(f"{folder}/rows")
    rows = spark.read.parquet(f"{folder}/rows")
    profiles = rows.select("profile", *[f"f_{name}" for name in FIELDS]).distinct()
    persons = _persons(_links(profiles), folder)
    return rows.join(persons, "profile", "left").select("patient_id", "updated_at", F.coalesce("person", "profile").alias("person"))


def entered_twice(linked: DataFrame) -> DataFrame:
    """Persons whose rows carry more than one patient_id, for review: person,
    patient_ids."""
    ids = linked.groupBy("person").agg(F.sort_array(F.collect_set("patient_id")).alias("patient_ids"))
    return ids.filter(F.size("patient_ids") > 1)
