"""Estimates, samples, clusters and learned checks against exact or brute-force results."""

import math
from collections import Counter, defaultdict

from pyspark.sql import functions as F

from hopline.functions.text import host_key, phone_key
from hopline.plans import common
from hopline.plans import estimates as ES
from hopline.plans import quality as Q


def test_distinct_estimates_within_five_percent(spark, sf001):
    load = common.load(spark, sf001)
    exact = {r[0]: r[1] for r in load.groupBy("country").agg(F.countDistinct("id")).collect()}
    for r in ES.approx_distinct_ids_by_country(spark, sf001).collect():
        want = exact[r["country"]]
        if want < 100:
            assert r["ids_estimate"] == float(want)
        else:
            assert abs(r["ids_estimate"] - want) <= 0.05 * want
    exact_day = {r[0]: r[1] for r in load.groupBy("snapshot_date").agg(F.countDistinct("id")).collect()}
    for r in ES.approx_distinct_ids_by_day(spark, sf001).collect():
        assert abs(r["ids_estimate"] - exact_day[r["snapshot_date"]]) <= 0.05 * exact_day[r["snapshot_date"]]


def test_sample_sizes_determinism_and_membership(spark, sf001):
    a = ES.sampled_quality_audit(spark, sf001, n=50, seed=3)
    b = ES.sampled_quality_audit(spark, sf001, n=50, seed=3)
    assert Counter(map(tuple, a.collect())) == Counter(map(tuple, b.collect()))
    counts = {r[0]: r[1] for r in a.groupBy("status").count().collect()}
    findings = Q.quality_findings(spark, sf001)
    avail = {r[0]: r[1] for r in findings.groupBy("status").count().collect()}
    assert counts == {s: min(50, c) for s, c in avail.items()}
    pool = defaultdict(int)
    for r in findings.select("status", "id", "name", "field_status").collect():
        pool[tuple(r)] += 1
    for r in a.collect():
        assert pool[tuple(r)] > 0


def test_clusters_equal_brute_force_union_find(spark, sf001):
    rows = common.load(spark, sf001).where(F.col("id").isNotNull())
    pairs = rows.select("id", phone_key("phone").alias("p"), host_key("website_url").alias("h")).collect()
    parent = {}

    def find(x):
        while parent.setdefault(x, x) != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    owner = {}
    for i, p, h in pairs:
        for k in (("p", p), ("h", h)):
            if k[1] is None:
                continue
            find(i)
            if k in owner:
                a, b = find(i), find(owner[k])
                if a != b:
                    parent[max(a, b)] = min(a, b)
            else:
                owner[k] = i
    comps = defaultdict(set)
    for i in list(parent):
        comps[find(i)].add(i)
    want = {(i, min(c), len(c)) for c in comps.values() if len(c) >= 2 for i in c}
    got = {tuple(r) for r in ES.duplicate_brewery_clusters(spark, sf001).collect()}
    assert got == want


def test_type_model_beats_majority_on_held_out_rows(spark, sf001):
    """Held out by id, so no brewery is seen in training; baseline: the training majority type."""
    from hopline.operators import learned as LR

    load = common.load(spark, sf001).withColumn("label", LR.normalized_type()).where(F.col("label").isNotNull())
    ids = load.select("id").distinct().withColumn("fold", F.pmod(F.xxhash64("id"), F.lit(5)))
    split = load.join(ids, on="id", how="left")
    train = split.where(F.col("fold") != 0)
    test = (
        split.where(F.col("fold") == 0)
        .select("id", "name", "address_1", "city", "state_province", "country", "label")
        .distinct()
        .withColumn("rid", F.monotonically_increasing_id())
        .cache()
    )
    model = LR.train_type_model(train)
    pred = LR.predict_type(test, model).join(test.select("rid", "label"), on="rid")
    acc = pred.where(F.col("predicted_type") == F.col("label")).count() / test.count()
    top = train.groupBy("label").count().orderBy(F.desc("count")).first()["label"]
    baseline = test.where(F.col("label") == top).count() / test.count()
    assert acc > baseline


def test_type_scores_equal_naive_bayes_over_all_types(spark):
    """Made-up records: shared, partly shared and unknown words, and a row without any."""
    from hopline.operators import learned as LR

    fields = "rid int, name string, address_1 string, city string, state_province string, country string, brewery_type string"
    typed = [(i, name, None, city, None, "X", kind) for i, (name, city, kind) in enumerate([
        ("Old Mill", "Ulm", "micro"), ("Old Bridge", "Ulm", "micro"), ("Mill Works", "Bonn", "large"), ("Tap Room", "Kiel", "bar"),
    ])]
    untyped = [(10, "Old Mill Works", "1 Tap", "Ulm", None, "X", None), (11, "Unheard", None, None, None, None, None), (12, None, None, "Kiel", None, "X", None)]
    train, rows = (spark.createDataFrame(r, fields) for r in (typed, untyped))
    model = LR.train_type_model(train)
    priors, likelihoods = ({tuple(r[:k]): r[k:] for r in table.collect()} for table, k in zip(model, (1, 2)))
    known = {token for _, token in likelihoods}
    got = {r.rid: (r.predicted_type, r.confidence) for r in LR.predict_type(rows, model).collect()}
    assert set(got) == {10, 11, 12}
    for row in rows.select("rid", LR.tokens().alias("toks")).collect():
        scores = {
            label: prior + sum(likelihoods.get((label, t), (unseen,))[0] for t in row.toks if t in known)
            for (label,), (prior, unseen) in priors.items()
        }
        best = max(scores, key=scores.get)
        assert got[row.rid][0] == best
        assert abs(got[row.rid][1] - 1 / sum(math.exp(s - scores[best]) for s in scores.values())) < 1e-9


def test_postal_model_flags_only_unusual_shapes(spark, sf001):
    out = ES.postal_format_model(spark, sf001)
    assert out.count() > 0
    assert out.agg(F.sum("rows")).first()[0] < common.load(spark, sf001).count() * 0.2
