"""Topic and sentiment scoring of text columns against the stored models.

Both models are linear. A topic score is the label's bias plus the sum of
count x weight over the text's non-stop-word tokens; the best label wins and
ties go to the lowest label_id. The sentiment score is the sum of
count x idf x weight over the text's bigrams; it is positive when above 0.

Scoring is one set-based job: every row's words and bigrams are exploded,
joined to one combined, size-checked broadcast model table and summed back per
row in a single aggregation. A long text is never copied per token.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cellpulse.functions.exprs import bind, explode_once
from cellpulse.functions.joins import sized_broadcast
from cellpulse.functions.text import STOP_WORDS, bigrams, tokens
from cellpulse.sources.models import SentimentModel, TopicModel
from cellpulse.sources.statuses import POSTS_SQL_CTE
from cellpulse.operators.buffers import BUFFER_SQL_CTE
from cellpulse.operators.textfeatures import BIGRAMS_SQL_CTE, SENTIMENT_TERMS_SQL_CTE, STOP_WORDS_SQL, TOKENS_SQL


def model_table(topic: TopicModel | None, sentiment: SentimentModel | None) -> tuple[DataFrame, int]:
    """One table for both models: a row per term (_term) with its weight for each label (_w_<id>) and its sentiment (_w_sent).

    Words have no space and bigrams have one, so they never meet. Stop words are left out here rather than taken out of
    every text. Also returns a bound on its row count, or None when a model's size is unknown (no broadcast then).
    """
    parts, n = [], 0
    if topic is not None:
        words = topic.terms.filter(~F.col("term").contains(" ") & ~F.col("term").isin(STOP_WORDS))
        parts.append(words.groupBy(F.col("term").alias("_term")).agg(
            *[F.sum(F.when(F.col("label_id") == lid, F.col("weight"))).alias(f"_w_{lid}") for lid, _, _ in topic.label_rows]))
        n = None if n is None or topic.n_terms is None else n + topic.n_terms
    if sentiment is not None:
        parts.append(sentiment.terms.filter(F.col("term").contains(" ")).select(
            F.col("term").alias("_term"), (F.col("idf") * F.col("weight")).alias("_w_sent")))
        n = None if n is None or sentiment.n_terms is None else n + sentiment.n_terms
    table = parts[0]
    for p in parts[1:]:
        table = table.unionByName(p, allowMissingColumns=True)
    return table, n


def best_label(topic: TopicModel, sums: dict[int, Column]) -> Column:
    """The highest bias + sum label; ties to the lowest label_id."""
    cands = [F.struct((F.lit(bias) + F.coalesce(sums[lid], F.lit(0.0))).alias("score"),
                      F.lit(-lid).alias("neg_id"), F.lit(label).alias("label"))
             for lid, label, bias in topic.label_rows]
    best = cands[0] if len(cands) == 1 else F.greatest(*cands)
    return best["label"]


def label_outputs(topic, sentiment, topic_sums, text_present):
    out = []
    if topic is not None:
        sums_by_label = {lid: F.col(f"s_{lid}") for lid, _, _ in topic.label_rows}
        out.append(best_label(topic, sums_by_label).alias("topic"))
        if topic_sums:
            out.append(F.array(*[F.coalesce(sums_by_label[lid], F.lit(0.0))
                                 for lid, _, _ in topic.label_rows]).alias("label_sums"))
    if sentiment is not None:
        score = F.when(text_present, F.coalesce(F.col("s_sent"), F.lit(0.0)))
        out += [score.alias("sentiment_score"), (score > 0).alias("decision"),
                F.when(score.isNull(), "unknown").when(score > 0, "positive").otherwise("negative").alias("sentiment")]
    return out


def sum_aggs(topic, sentiment):
    aggs = []
    if topic is not None:
        aggs += [F.sum(f"_w_{lid}").alias(f"s_{lid}") for lid, _, _ in topic.label_rows]
    if sentiment is not None:
        aggs.append(F.sum("_w_sent").alias("s_sent"))
    return aggs


def text_terms(text_col, topic, sentiment):
    """The words and bigrams of the text column that the models need, tokenised once."""
    toks = tokens(F.coalesce(F.col(text_col), F.lit("")))
    if sentiment is None:
        return toks
    return bigrams(toks) if topic is None else bind(toks, lambda t: F.concat(t, bigrams(t)))


def score_texts(df: DataFrame, key_cols: list[str], text_col: str,
                topic: TopicModel | None = None, sentiment: SentimentModel | None = None,
                topic_sums: bool = False) -> DataFrame:
    """Add ``topic`` and/or ``sentiment_score``/``decision``/``sentiment`` to every row of df.

    ``key_cols`` must identify rows uniquely (nulls allowed). Only the key and
    the text are exploded; the per-row sums come from a hash aggregation and
    are joined back on the key, so rows without any known term keep their
    place. Null text scores as '' for the topic and gives a null score, null
    decision and 'unknown' sentiment. With ``topic_sums`` the per-label sums
    come back as an array ``label_sums`` aligned with ``topic.label_rows``.
    """
    keys = [f"_k{i}" for i in range(len(key_cols))]
    exploded = (df.select(*[F.col(k).alias(a) for k, a in zip(key_cols, keys)],
                          explode_once(text_terms(text_col, topic, sentiment)).alias("_term")))
    model, n_rows = model_table(topic, sentiment)
    sums = exploded.join(sized_broadcast(model, n_rows), "_term").groupBy(*keys).agg(
        *sum_aggs(topic, sentiment))
    cond = [df[k].eqNullSafe(sums[a]) for k, a in zip(key_cols, keys)]
    both = df.join(sums, cond, "left")
    return both.select(*[df[c] for c in df.columns], *label_outputs(topic, sentiment, topic_sums, df[text_col].isNotNull()))


def score_keys(df: DataFrame, key_cols: list[str], text_col: str, carry: list[str] | None = None,
               topic: TopicModel | None = None, sentiment: SentimentModel | None = None,
               topic_sums: bool = False) -> DataFrame:
    """Labels per row without a join back: output the keys, ``carry`` columns and the labels.

    Each row becomes one row per term, or a single one if it has none. A left
    broadcast join finds the known terms; these and each row's first term go
    into one hash aggregation keyed by the row key, which gives every row its sums. ``carry`` columns must be fixed-width (numbers, timestamps), so the
    aggregation stays hash-based; rows must be unique per key.
    """
    carry = carry or []
    keys = [f"_k{i}" for i in range(len(key_cols))]
    exploded = df.select(*[F.col(k).alias(a) for k, a in zip(key_cols, keys)], F.col(text_col).isNotNull().alias("_present"),
                         *[F.col(c).alias(f"_c_{c}") for c in carry],
                         F.posexplode_outer(text_terms(text_col, topic, sentiment)).alias("_at", "_term"))
    model, n_rows = model_table(topic, sentiment)
    joined = exploded.join(sized_broadcast(model.withColumn("_known", F.lit(True)), n_rows), "_term", "left")
    joined = joined.filter(F.col("_known") | F.col("_at").isNull() | (F.col("_at") == 0))
    agg = joined.groupBy(*keys).agg(F.max("_present").alias("_present"),
                                    *[F.max(f"_c_{c}").alias(f"_c_{c}") for c in carry],
                                    *sum_aggs(topic, sentiment))
    return agg.select(*[F.col(a).alias(k) for k, a in zip(key_cols, keys)],
                      *[F.col(f"_c_{c}").alias(c) for c in carry],
                      *label_outputs(topic, sentiment, topic_sums, F.col("_present")))


def topic_scores(posts: DataFrame, topic: TopicModel) -> DataFrame:
    """One row per post and label: bias + sum of count x weight."""
    scored = score_keys(posts, ["post_id"], "text", topic=topic, topic_sums=True)
    labels = F.array(*[F.struct(F.lit(i).alias("i"), F.lit(lid).alias("label_id"), F.lit(label).alias("label"),
                                F.lit(bias).alias("bias"))
                       for i, (lid, label, bias) in enumerate(topic.label_rows)])
    return (scored.select("post_id", "label_sums", F.explode(labels).alias("l"))
            .select("post_id", F.col("l.label_id").cast("int").alias("label_id"), F.col("l.label").alias("label"),
                    (F.col("l.bias") + F.element_at("label_sums", F.col("l.i") + 1)).alias("score")))


def classify_topic(posts: DataFrame, topic: TopicModel) -> DataFrame:
    return score_keys(posts, ["post_id"], "text", topic=topic).select("post_id", "topic")


def sentiment_decision(posts: DataFrame, sentiment: SentimentModel) -> DataFrame:
    s = score_keys(posts, ["post_id"], "text", sentiment=sentiment)
    return s.select("post_id", F.col("sentiment_score").alias("score"), "decision")


def classify_sentiment(posts: DataFrame, sentiment: SentimentModel) -> DataFrame:
    s = score_keys(posts, ["post_id"], "text", sentiment=sentiment)
    return s.select("post_id", "sentiment")


SUMMARY_KEY = ["kind", "cell_lat", "cell_lng", "ts", "post_id"]


def classify_cells(summaries: DataFrame, topic: TopicModel, sentiment: SentimentModel) -> DataFrame:
    """Label each summary from its combined text (so bigrams can span posts).

    Tombstones carry '' and get the highest-bias label and 'negative'.
    """
    s = score_texts(summaries, SUMMARY_KEY, "text", topic=topic, sentiment=sentiment)
    return s.select(*summaries.columns, "topic", "sentiment")


def label_posts(posts: DataFrame, topic: TopicModel, sentiment: SentimentModel) -> DataFrame:
    """Every post with its own topic and sentiment; null text gets 'unknown' sentiment."""
    s = score_texts(posts, ["post_id"], "text", topic=topic, sentiment=sentiment)
    return s.select(*posts.columns, "topic", "sentiment")


# Oracle SQL (DuckDB): the same results stated independently, used by the tests.
TOPIC_MODEL_SQL_CTE = """tm AS (SELECT f.term, w.label_id, w.weight
       FROM (SELECT DISTINCT * FROM topic_weights) w JOIN topic_features f USING (feature_id))"""

TOPIC_SCORES_SQL = f"""WITH {POSTS_SQL_CTE}, {TOPIC_MODEL_SQL_CTE},
w AS (SELECT post_id, unnest({TOKENS_SQL}) AS term FROM p),
s AS (SELECT post_id, label_id, sum(weight) AS s FROM w JOIN tm USING (term)
      WHERE term NOT IN {STOP_WORDS_SQL} GROUP BY post_id, label_id)
SELECT p.post_id, l.label_id, l.label, l.bias + coalesce(s.s, 0.0) AS score
FROM p CROSS JOIN topic_labels l LEFT JOIN s ON s.post_id = p.post_id AND s.label_id = l.label_id"""

CLASSIFY_TOPIC_SQL = f"""WITH sc AS ({TOPIC_SCORES_SQL})
SELECT post_id, label AS topic FROM sc
QUALIFY row_number() OVER (PARTITION BY post_id ORDER BY score DESC, label_id) = 1"""

SENTIMENT_DECISION_SQL = f"""WITH {POSTS_SQL_CTE}, {BIGRAMS_SQL_CTE}, {SENTIMENT_TERMS_SQL_CTE},
s AS (SELECT post_id, sum(idf * weight) AS s FROM bi JOIN sm USING (term) GROUP BY post_id)
SELECT p.post_id, CASE WHEN p.text IS NOT NULL THEN coalesce(s.s, 0.0) END AS score,
       CASE WHEN p.text IS NOT NULL THEN coalesce(s.s, 0.0) > 0 END AS decision
FROM p LEFT JOIN s USING (post_id)"""

CLASSIFY_SENTIMENT_SQL = f"""WITH d AS ({SENTIMENT_DECISION_SQL})
SELECT post_id, CASE WHEN decision IS NULL THEN 'unknown' WHEN decision THEN 'positive' ELSE 'negative' END AS sentiment
FROM d"""

CLASSIFY_CELLS_SQL_TEMPLATE = """WITH {summaries}, {topic_model}, {sentiment_terms},
sk AS (SELECT *, kind || ':' || cell_lat || ':' || cell_lng || ':' || epoch_us(ts) || ':' || coalesce(post_id, -1) AS rid
       FROM summ),
w AS (SELECT rid, unnest({tokens}) AS term FROM sk),
tsum AS (SELECT rid, label_id, sum(weight) AS s FROM w JOIN tm USING (term) WHERE term NOT IN {stop} GROUP BY rid, label_id),
best AS (SELECT sk.rid, l.label,
                row_number() OVER (PARTITION BY sk.rid ORDER BY l.bias + coalesce(tsum.s, 0.0) DESC, l.label_id) AS rn
         FROM sk CROSS JOIN topic_labels l LEFT JOIN tsum ON tsum.rid = sk.rid AND tsum.label_id = l.label_id),
toks AS (SELECT rid, {tokens} AS t FROM sk),
bi AS (SELECT rid, unnest(list_transform(range(1, len(t)), lambda i: t[i] || ' ' || t[i + 1])) AS term FROM toks),
ssum AS (SELECT rid, sum(idf * weight) AS s FROM bi JOIN sm USING (term) GROUP BY rid)
SELECT sk.kind, sk.ts, sk.post_id, sk.cell_lat, sk.cell_lng, sk.n, sk.avg_lat, sk.avg_lng, sk.text, b.label AS topic,
       CASE WHEN coalesce(ssum.s, 0.0) > 0 THEN 'positive' ELSE 'negative' END AS sentiment
FROM sk JOIN best b ON b.rid = sk.rid AND b.rn = 1 LEFT JOIN ssum ON ssum.rid = sk.rid"""

CLASSIFY_CELLS_SQL = CLASSIFY_CELLS_SQL_TEMPLATE.format(
    summaries=BUFFER_SQL_CTE, topic_model=TOPIC_MODEL_SQL_CTE, sentiment_terms=SENTIMENT_TERMS_SQL_CTE,
    tokens=TOKENS_SQL, stop=STOP_WORDS_SQL)
