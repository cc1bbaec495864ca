"""Keywords of abstracts: yearly trends and search for prior art.

Terms are counted inside each row. Only sums per (year, term) and a few numbers
per document are shuffled or stored, never the terms of every document.
"""

from __future__ import annotations

from functools import reduce
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from grantlens.operators.analytics import DEFAULT_FILTER, PatentFilter, filtered_patents, with_any_inventor_from
from grantlens.operators.clean import CleanTables
from grantlens.session import stored

# Stop words dropped from keyword trends.
KEYWORD_STOP_WORDS = (
    "the a an and or of to in on for with by at is are be it its this that which "
    "each one first second third least wherein whereby"
).split()

# Terms: maximal runs of two or more Unicode letters, digits or underscores.
TERM_PATTERN = r"[\p{L}\p{N}_]{2,}"


def terms_of(text: Column | str, stop_words: Sequence[str] = KEYWORD_STOP_WORDS) -> Column:
    """The terms of a text in order, repeats included, without stop words."""
    return F.filter(F.regexp_extract_all(F.lower(text), F.lit(TERM_PATTERN), 0), lambda t: ~t.isin(*stop_words))


def counts_of(terms: Column, wanted: Column) -> Column:
    """How often each wanted term occurs among ``terms``."""
    return F.transform(wanted, lambda w: F.size(F.filter(terms, lambda t: t == w)))


def yearly_documents(tables: CleanTables, f: PatentFilter = DEFAULT_FILTER) -> DataFrame:
    """(year, text) for the abstracts with text of the patents that ``f`` keeps."""
    patents = with_any_inventor_from(tables, filtered_patents(tables, f), f.countries)
    years = patents.select("patent_id", F.year("filing_date").alias("year"))
    texts = tables.g_abstract.where("abstract_text IS NOT NULL")
    return texts.join(years, "patent_id").select("year", F.col("abstract_text").alias("text"))


def keyword_trends(docs: DataFrame, k: int = 10, stop_words: Sequence[str] = KEYWORD_STOP_WORDS) -> DataFrame:
    """Per year, the k most frequent terms with their summed normalised TF-IDF weights.

    ``docs`` has year and text. A document's vector over its year's k terms is
    ``count * idf`` scaled to unit length.
    """
    docs = docs.select("year", terms_of("text", stop_words).alias("terms"))
    totals = docs.select("year", F.explode("terms").alias("term")).groupBy("year", "term").count()
    rank = F.row_number().over(Window.partitionBy("year").orderBy(F.desc("count"), "term"))
    best = totals.withColumn("rank", rank).where(F.col("rank") <= k)
    # k terms a year.
    vocabulary = stored(best.groupBy("year").agg(F.sort_array(F.collect_list("term")).alias("vocabulary")), "keywords")
    counts = docs.join(F.broadcast(vocabulary), "year")
    counts = stored(
        counts.select("year", counts_of(F.col("terms"), F.col("vocabulary")).alias("counts")), "keyword-counts"
    )
    found = counts.select("year", F.posexplode("counts").alias("at", "n")).groupBy("year", "at").agg(
        (F.log((1 + F.count(F.lit(1))) / (1 + F.count_if(F.col("n") > 0))) + 1).alias("idf")
    )
    idf = found.groupBy("year").agg(F.sort_array(F.collect_list(F.struct("at", "idf")))["idf"].alias("idf"))
    weights = counts.join(F.broadcast(idf), "year").select(
        "year", F.zip_with("counts", "idf", lambda n, i: n * i).alias("weights")
    )
    norm = F.sqrt(F.aggregate("weights", F.lit(0.0), lambda total, w: total + w * w))
    scores = (
        weights.withColumn("norm", norm)
        .select("year", "norm", F.posexplode("weights").alias("at", "weight"))
        .groupBy("year", "at")
        .agg(F.sum(F.when(F.col("norm") > 0, F.col("weight") / F.col("norm")).otherwise(0.0)).alias("score"))
    )
    return (
        scores.join(F.broadcast(vocabulary), "year")
        .select(F.col("year").cast("int"), F.get("vocabulary", F.col("at")).alias("keyword"), "score")
        .orderBy("year", F.desc("score"), "keyword")
    )


def prior_art_search(tables: CleanTables, descriptions: Sequence[str], most: int = 20) -> DataFrame:
    """The patents whose abstracts match each description best, by BM25 (k1 1.2, b 0.75).

    Returns (description_no from 1, rank, patent_id, title, score). Abstracts
    without any term of a description are no hits; equal scores go by patent_id.
    """
    spark = tables.patents.sparkSession
    asked = spark.createDataFrame(list(enumerate(descriptions, 1)), "no int, text string")
    wanted = {r.no: r.terms for r in asked.select("no", F.array_distinct(terms_of("text")).alias("terms")).collect()}
    terms = sorted(set().union(*wanted.values()))
    if not terms:
        return spark.createDataFrame([], "description_no int, rank int, patent_id string, title string, score double")
    texts = tables.g_abstract.where("abstract_text IS NOT NULL").select("patent_id", terms_of("abstract_text").alias("t"))
    listed = F.array(*map(F.lit, terms))
    docs = stored(
        texts.select("patent_id", F.size("t").alias("length"), counts_of(F.col("t"), listed).alias("counts")),
        "search-term-counts",
    )
    n_docs, mean, *with_term = docs.agg(
        F.count(F.lit(1)), F.avg("length"), *(F.count_if(F.col("counts")[i] > 0) for i in range(len(terms)))
    ).first()

    def part(term: str) -> Column:
        n, f = with_term[terms.index(term)], F.col("counts")[terms.index(term)]
        idf = F.log(F.lit(1 + (n_docs - n + 0.5) / (n + 0.5)))
        return F.when(f > 0, idf * 2.2 * f / (f + 0.3 + 0.9 * F.col("length") / F.lit(mean))).otherwise(0.0)

    def held(own: list[str]) -> Column:
        """Whether any term occurs; a very common one may still score 0 after rounding."""
        return reduce(Column.__or__, (F.col("counts")[terms.index(t)] > 0 for t in own), F.lit(False))

    scores = F.array(
        *(
            F.struct(F.lit(no).alias("description_no"), F.round(sum(map(part, own), F.lit(0.0)), 6).alias("score"), held(own).alias("hit"))
            for no, own in wanted.items()
        )
    )
    hits = docs.select("patent_id", F.inline(scores)).where("hit")
    rank = F.row_number().over(Window.partitionBy("description_no").orderBy(F.desc("score"), "patent_id"))
    best = hits.withColumn("rank", rank).where(F.col("rank") <= most)
    # A few hits for each description.
    return tables.patents.join(F.broadcast(best), "patent_id").select(
        "description_no", "rank", "patent_id", "title", "score"
    )


# Reference SQL (DuckDB), appended to the clean-table CTEs ----------------------

_STOP_LIST = ", ".join(f"'{w}'" for w in KEYWORD_STOP_WORDS)

KEYWORD_TRENDS_SQL = f"""
, docs AS (SELECT a.patent_id AS doc_id, year(p.filing_date)::INT AS year, a.abstract_text AS text
           FROM g_abstract a JOIN patents p ON a.patent_id = p.patent_id
           WHERE a.abstract_text IS NOT NULL AND year(p.filing_date) BETWEEN 2004 AND 2024),
terms AS (SELECT doc_id, year, unnest(regexp_extract_all(lower(text), '[\\p{{L}}\\p{{N}}_]{{2,}}')) AS term FROM docs),
tf AS (SELECT year, doc_id, term, count(*) AS tf FROM terms WHERE term NOT IN ({_STOP_LIST}) GROUP BY ALL),
st AS (SELECT year, term, sum(tf) AS total, count(*) AS df FROM tf GROUP BY ALL),
vocab AS (SELECT * FROM st QUALIFY row_number() OVER (PARTITION BY year ORDER BY total DESC, term) <= 10),
nd AS (SELECT year, count(*) AS n FROM docs GROUP BY ALL),
idf AS (SELECT v.year, v.term, ln((1.0 + n) / (1.0 + df)) + 1 AS idf FROM vocab v JOIN nd USING (year)),
w AS (SELECT tf.year, tf.doc_id, tf.term, tf.tf * idf.idf AS w FROM tf JOIN idf USING (year, term)),
nrm AS (SELECT year, doc_id, sqrt(sum(w * w)) AS norm FROM w GROUP BY ALL)
SELECT v.year, v.term AS keyword,
       coalesce((SELECT sum(CASE WHEN norm > 0 THEN w.w / norm ELSE 0 END) FROM w JOIN nrm USING (year, doc_id)
                 WHERE w.year = v.year AND w.term = v.term), 0.0) AS score
FROM vocab v
"""


def prior_art_sql(descriptions: Sequence[str], most: int = 20) -> str:
    """Reference SQL for a search with these descriptions."""
    asked = ", ".join(f"({i}, '{d}')" for i, d in enumerate(descriptions, 1))
    pattern = r"[\p{L}\p{N}_]{2,}"
    return f"""
, words AS (SELECT patent_id, unnest(regexp_extract_all(lower(abstract_text), '{pattern}')) AS term FROM g_abstract),
kept AS (SELECT * FROM words WHERE term NOT IN ({_STOP_LIST})),
lengths AS (SELECT a.patent_id, count(k.term) AS length FROM g_abstract a LEFT JOIN kept k USING (patent_id)
            WHERE a.abstract_text IS NOT NULL GROUP BY ALL),
sizes AS (SELECT count(*) AS n_docs, avg(length) AS mean FROM lengths),
asked AS (SELECT DISTINCT no, unnest(regexp_extract_all(lower(d), '{pattern}')) AS term FROM (VALUES {asked}) v(no, d)),
f AS (SELECT patent_id, term, count(*) AS f FROM kept GROUP BY ALL),
n AS (SELECT term, count(*) AS n FROM f GROUP BY ALL),
scores AS (
  SELECT no, patent_id, round(sum(ln(1 + (n_docs - n + 0.5) / (n + 0.5)) * 2.2 * f
                                  / (f + 0.3 + 0.9 * length / mean)), 6) AS score
  FROM asked JOIN f USING (term) JOIN n USING (term) JOIN lengths USING (patent_id), sizes GROUP BY ALL),
ranked AS (SELECT *, row_number() OVER (PARTITION BY no ORDER BY score DESC, patent_id) AS rank FROM scores)
SELECT no, rank, patent_id, title, score FROM ranked JOIN patents USING (patent_id) WHERE rank <= {most}
"""
