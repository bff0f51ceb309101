"""Filtering URLs with rules and, where none fits, with character language models.

Two smoothed Markov models of variable order are learned from accepted and rejected
addresses. An address is judged by the difference of its log-likelihoods a
character, against a threshold calibrated on addresses kept out of training.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from clausewise.sources.tables import materialize

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
ORDER = 4


def host_and_path(url: Column) -> tuple[Column, Column]:
    """The host, A-Z in lower case, and the path up to ``?`` or ``#``; both empty without ``://``."""
    at = F.coalesce(F.instr(url, "://"), F.lit(0))
    rest = F.when(at > 0, F.substring(url, at + 3, F.char_length(url))).otherwise("")
    host = F.translate(F.regexp_extract(rest, "^[^/?#]*", 0), UPPER, LOWER)
    return host, F.regexp_extract(rest, "^[^/?#]*([^?#]*)", 1)


def matching_rule(host: Column, path: Column, rules: dict[str, str]) -> Column:
    """The longest rule (``host/path``) whose host is the host or above it and whose path starts the path; else null."""
    found = F.lit(None).cast("string")
    for rule in sorted(rules, key=lambda r: (len(r), r)):
        name, slash, start = rule.partition("/")
        fits = ((host == name) | F.endswith(host, F.lit("." + name))) & F.startswith(path, F.lit(slash + start))
        found = F.when(fits, F.lit(rule)).otherwise(found)
    return found


def _grams(df: DataFrame) -> DataFrame:
    """Each character of ``address`` and its end, with the characters before it: ``gram`` of ``ORDER`` characters."""
    padded = F.concat(F.lit("\x02" * (ORDER - 1)), F.col("address"), F.lit("\x03"))
    places = F.sequence(F.lit(1), F.char_length("address") + 1)
    return df.select("*", F.explode(F.transform(places, lambda i: F.substring(padded, i, F.lit(ORDER)))).alias("gram"))


def train(examples: DataFrame, weight: float = 8.0, seen: int = 4) -> DataFrame:
    """``gram`` and ``ratio``: the log of how much likelier its last character is among accepted addresses.

    ``examples`` has ``address`` and ``accepted``. Each model's estimate for a context
    is smoothed with that of the next shorter context, which counts as ``weight``
    characters. All grams of up to ``ORDER`` characters seen at least ``seen`` times are
    kept, so the model grows with the examples.
    """
    yes, no = F.sum(F.col("accepted").cast("long")), F.sum((~F.col("accepted")).cast("long"))
    counts = _grams(examples).groupBy("gram").agg(yes.alias("yes"), no.alias("no"))
    kept, shorter = None, None
    for order in range(1, ORDER + 1):
        gram = F.substring("gram", -order, order)
        level = counts.groupBy(gram.alias("gram")).agg(F.sum("yes").alias("yes"), F.sum("no").alias("no"))
        context = Window.partitionBy(F.substring("gram", 1, order - 1)) if order > 1 else Window.partitionBy()
        level = level.withColumns({"all_yes": F.sum("yes").over(context), "all_no": F.sum("no").over(context)})
        if shorter is None:
            level = level.withColumns({"base_yes": F.lit(1 / 256), "base_no": F.lit(1 / 256)})
        else:
            base = shorter.select(F.col("gram").alias("_end"), F.col("p_yes").alias("base_yes"), F.col("p_no").alias("base_no"))
            level = level.withColumn("_end", F.substring("gram", 2, order)).join(base, "_end").drop("_end")
        shorter = materialize(
            level.select(
                "gram",
                (F.col("yes") + F.col("no")).alias("seen"),
                ((F.col("yes") + weight * F.col("base_yes")) / (F.col("all_yes") + weight)).alias("p_yes"),
                ((F.col("no") + weight * F.col("base_no")) / (F.col("all_no") + weight)).alias("p_no"),
            ),
            "grams",
        )
        kept = shorter if kept is None else kept.union(shorter)
    return kept.filter(F.col("seen") >= seen).select("gram", F.log(F.col("p_yes") / F.col("p_no")).alias("ratio"))


def score(addresses: DataFrame, model: DataFrame) -> DataFrame:
    """``address`` and ``score``, the mean log ratio of its characters, each in the longest context that the model knows."""
    grams = _grams(addresses.select("address").distinct())
    ratios = []
    for order in range(ORDER, 0, -1):
        known = model.filter(F.char_length("gram") == order).select(F.col("gram").alias(f"_g{order}"), F.col("ratio").alias(f"_r{order}"))
        grams = grams.withColumn(f"_g{order}", F.substring("gram", -order, order)).join(known, f"_g{order}", "left")
        ratios.append(F.col(f"_r{order}"))
    return grams.groupBy("address").agg(F.avg(F.coalesce(*ratios, F.lit(0.0))).alias("score"))


def judge_urls(df: DataFrame, rules: dict[str, str], url: str = "url", keep: float = 0.99) -> DataFrame:
    """Add ``host``, ``path``, ``rule``, ``score`` and ``verdict`` (``allow`` or ``block``).

    The longest fitting rule decides. Other URLs go by the models, which learn
    from all addresses that rules allow and block but one in five, drawn by hash. These set the threshold: at least the share ``keep`` of
    those that rules allow passes, and so does all that is likelier accepted than
    rejected. Without examples of both kinds the models allow everything. A null URL or one without ``://`` has
    an empty host and path and, as there is nothing to judge, no score and the verdict allow.
    """
    host, path = host_and_path(F.col(url))
    names = ["host", "path", "rule", "score", "verdict"]
    rows = df.drop(*names).withColumns({"host": host, "path": path})
    rows = rows.withColumn("rule", matching_rule(F.col("host"), F.col("path"), rules))
    allowed = F.col("rule").isin([r for r, v in rules.items() if v == "allow"])
    address = F.concat("host", "path")
    ruled = rows.filter(F.col("rule").isNotNull()).select(address.alias("address"), allowed.alias("accepted")).distinct()
    drawn = materialize(ruled, "url-examples")
    spare = F.pmod(F.xxhash64(F.lit(1), "address"), F.lit(5)) == 0
    model = materialize(train(drawn.filter(~spare)), "url-model")
    held = score(drawn.filter(spare), model).join(drawn, "address")
    passing = F.percentile_approx(F.when(F.col("accepted"), F.col("score")), 1 - keep, 10_000)
    passes, rejected = held.agg(passing, F.count_if(~F.col("accepted"))).first()
    threshold = min(passes, 0.0) if passes is not None and rejected else None
    rows = rows.withColumn("address", address)
    scored = score(rows.filter("address != ''").select("address"), model)
    by_model = F.when(F.col("score") < threshold, "block").otherwise("allow") if threshold is not None else F.lit("allow")
    verdict = F.when(F.col("rule").isNull(), by_model).when(allowed, "allow").otherwise("block")
    found = rows.join(scored, "address").unionByName(rows.filter("address = ''").withColumn("score", F.lit(None).cast("double")))
    return found.withColumn("verdict", verdict).select(*[c for c in df.columns if c not in names], *names)
