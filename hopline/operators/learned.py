"""Checks learned from the data itself: brewery type from text, usual postal-code shapes.

Both are counting models trained and applied with Spark aggregations and joins.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Fields whose words and values describe a brewery for the type model.
TEXT_FIELDS = ("name", "address_1")
PLACE_FIELDS = ("city", "state_province", "country")


def tokens(text_fields: Sequence[str] = TEXT_FIELDS, place_fields: Sequence[str] = PLACE_FIELDS) -> Column:
    """Lower-cased words of the text fields plus ``field=value`` tokens of the place fields."""
    words = [F.split(F.lower(F.coalesce(F.col(f), F.lit(""))), r"[^\p{L}\p{N}]+") for f in text_fields]
    places = [F.array(F.concat(F.lit(f"{f}="), F.lower(F.trim(F.col(f))))) for f in place_fields]
    merged = F.flatten(F.array(*words, *[F.coalesce(p, F.array().cast("array<string>")) for p in places]))
    return F.array_distinct(F.filter(merged, lambda t: (t != "") & t.isNotNull()))


def normalized_type() -> Column:
    t = F.lower(F.trim(F.col("brewery_type")))
    return F.when(t != "", t)


def train_type_model(rows: DataFrame, alpha: float = 1.0) -> tuple[DataFrame, DataFrame]:
    """A multinomial naive Bayes model: (per type log prior, per token and type log likelihood)."""
    typed = rows.withColumn("label", normalized_type()).where(F.col("label").isNotNull())
    docs = typed.select("label", tokens().alias("toks"))
    priors = docs.groupBy("label").agg(F.count(F.lit(1)).alias("docs"))
    total_docs = docs.select(F.count(F.lit(1))).scalar()
    priors = priors.withColumn("log_prior", F.log(F.col("docs") / total_docs)).select("label", "log_prior")
    counts = docs.select("label", F.explode("toks").alias("token")).groupBy("label", "token").agg(
        F.count(F.lit(1)).alias("n")
    )
    vocab = counts.select(F.countDistinct("token")).scalar()
    per_label = counts.groupBy("label").agg(F.sum("n").alias("label_tokens"))
    lik = counts.join(per_label, on="label").withColumn(
        "log_lik", F.log((F.col("n") + alpha) / (F.col("label_tokens") + alpha * vocab))
    )
    unseen = per_label.withColumn("log_unseen", F.log(F.lit(alpha) / (F.col("label_tokens") + alpha * vocab)))
    return priors.join(unseen.select("label", "log_unseen"), on="label"), lik.select("label", "token", "log_lik")


def predict_type(rows: DataFrame, model: tuple[DataFrame, DataFrame], key: str = "rid") -> DataFrame:
    """``key, predicted_type, confidence`` for every row (``key`` must identify rows).

    Without a token in common, a type's score depends on a row's number of tokens only. It is worked
    out once per number; a row itself meets only the types that share one of its tokens.
    """
    priors, lik = model
    # Tokens the model never saw carry no evidence and are left out of every type's score.
    known = lik.select("token").distinct()
    toks = rows.select(key, F.explode(tokens()).alias("token")).join(known, on="token")
    n_tokens = toks.groupBy(key).agg(F.count(F.lit(1)).alias("n"))
    counted = rows.select(key).join(n_tokens, on=key, how="left").select(key, F.coalesce("n", F.lit(0)).alias("n_tok"))

    types = priors.agg(F.collect_list(F.struct("label", "log_prior", "log_unseen"))).scalar()
    plain = counted.select("n_tok").distinct().select("n_tok", F.explode(types).alias("t"))
    plain = plain.select("n_tok", "t.label", (F.col("t.log_prior") + F.col("n_tok") * F.col("t.log_unseen")).alias("score"))
    plain = plain.groupBy("n_tok").agg(
        F.max_by("label", "score").alias("plain_type"), F.max("score").alias("plain_best"), F.collect_list("score").alias("plain_scores")
    )

    gains = toks.join(lik, on="token").join(priors, on="label").groupBy(key, "label", "log_prior", "log_unseen").agg(
        F.sum(F.col("log_lik") - F.col("log_unseen")).alias("gain")
    )
    unshared = F.col("log_prior") + F.col("n_tok") * F.col("log_unseen")
    hits = gains.join(counted, on=key).select(key, "label", unshared.alias("unshared"), (unshared + F.col("gain")).alias("score"))
    hits = hits.groupBy(key).agg(
        F.max_by("label", "score").alias("hit_type"),
        F.max("score").alias("hit_best"),
        F.collect_list(F.struct("score", "unshared")).alias("hits"),
    )
    # A shared token only raises a type's score, so the best of both is the best of all types.
    best = F.greatest("plain_best", "hit_best")

    def total(scores: str, share: Callable[[Column], Column]) -> Column:
        return F.coalesce(F.aggregate(scores, F.lit(0.0), lambda acc, s: acc + share(s)), F.lit(0.0))

    norm = total("plain_scores", lambda s: F.exp(s - F.col("best"))) + total(
        "hits", lambda s: F.exp(s["score"] - F.col("best")) - F.exp(s["unshared"] - F.col("best"))
    )
    found = counted.join(plain, on="n_tok").join(hits, on=key, how="left").withColumn("best", best)
    chosen = F.when(F.col("hit_best") == F.col("best"), F.col("hit_type")).otherwise(F.col("plain_type"))
    return found.select(key, chosen.alias("predicted_type"), (F.lit(1.0) / norm).alias("confidence"))


def postal_shape(code: Column) -> Column:
    """The shape of a code: ASCII digits as ``9``, ASCII letters as ``A``, other characters kept."""
    return F.regexp_replace(F.regexp_replace(code, "[0-9]", "9"), "[A-Za-z]", "A")


def usual_shapes(rows: DataFrame, min_share: float = 0.01, min_rows: int = 3) -> DataFrame:
    """Per country, the shapes that cover at least ``min_share`` of its codes and ``min_rows`` rows."""
    shapes = rows.where(F.col("postal_code").isNotNull()).groupBy("country", postal_shape(F.col("postal_code")).alias("shape")).agg(
        F.count(F.lit(1)).alias("rows")
    )
    totals = shapes.groupBy(F.col("country").alias("t_country")).agg(F.sum("rows").alias("total"))
    joined = shapes.join(totals, shapes["country"].eqNullSafe(totals["t_country"])).select(
        "country", "shape", "rows", "total"
    )
    return joined.where((F.col("rows") >= min_rows) & (F.col("rows") >= F.col("total") * min_share)).select(
        "country", "shape", (F.col("rows") / F.col("total")).alias("share")
    )
