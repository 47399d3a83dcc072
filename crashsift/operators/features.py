"""TF-IDF features of message templates: tokens, unigram and bigram counts, a
vocabulary of the most frequent terms, smoothed IDF and L2-normalised vectors.

The model is fitted over weighted templates: a template's counts enter the
totals once per log row that carries it. Only the fitted vocabulary (at most
``max_features`` terms) reaches the driver; vectors are then made row by
row from each template's terms, with no shuffle.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml.feature import CountVectorizerModel, ElementwiseProduct, Normalizer
from pyspark.ml.functions import vector_to_array
from pyspark.ml.linalg import Vectors
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from crashsift.functions.text import WORD_CHARS
from crashsift.session import keep

# Width of the feature vectors: the number of vocabulary terms kept.
MAX_FEATURES = 100

# Words of two or more word characters.
TOKEN_PATTERN = f"(?<![{WORD_CHARS}])[{WORD_CHARS}]{{2,}}(?![{WORD_CHARS}])"

# English stop words removed before terms are formed (318 words).
STOP_WORDS = frozenset(
    """
a about above across after afterwards again against all almost alone along already also although
always am among amongst amoungst amount an and another any anyhow anyone anything anyway anywhere
are around as at back be became because become becomes becoming been before beforehand behind being
below beside besides between beyond bill both bottom but by call can cannot cant co con could
couldnt cry de describe detail do done down due during each eg eight either eleven else elsewhere
empty enough etc even ever every everyone everything everywhere except few fifteen fifty fill find
fire first five for former formerly forty found four from front full further get give go had has
hasnt have he hence her here hereafter hereby herein hereupon hers herself him himself his how
however hundred i ie if in inc indeed interest into is it its itself keep last latter latterly
least less ltd made many may me meanwhile might mill mine more moreover most mostly move much must
my myself name namely neither never nevertheless next nine no nobody none noone nor not nothing now
nowhere of off often on once one only onto or other others otherwise our ours ourselves out over
own part per perhaps please put rather re same see seem seemed seeming seems serious several she
should show side since sincere six sixty so some somehow someone something sometime sometimes
somewhere still such system take ten than that the their them themselves then thence there
thereafter thereby therefore therein thereupon these they thick thin third this those though three
through throughout thru thus to together too top toward towards twelve twenty two un under until up
upon us very via was we well were what whatever when whence whenever where whereafter whereas
whereby wherein whereupon wherever whether which while whither who whoever whole whom whose why
will with within without would yet you your yours yourself yourselves
""".split()
)


def tokenize(text="clean_message", stop_words=STOP_WORDS) -> Column:
    """Words of two or more word characters, left to right, minus stop words."""
    t = F.col(text) if isinstance(text, str) else text
    words = F.regexp_extract_all(t, F.lit(TOKEN_PATTERN), 0)
    stops = sorted(stop_words)
    return F.filter(words, lambda w: ~w.isin(stops))


def terms(tokens="tokens") -> Column:
    """Unigrams followed by bigrams (adjacent tokens joined by one space), repeats kept.

    Stop words are gone before pairing, so a bigram can span a removed word.
    """
    tok = F.col(tokens) if isinstance(tokens, str) else tokens
    following = F.slice(tok, 2, F.greatest(F.size(tok), F.lit(1)))
    pairs = F.zip_with(tok, following, lambda a, b: F.concat(a, F.lit(" "), b))
    return F.concat(tok, F.filter(pairs, lambda p: p.isNotNull()))


def term_counts(df: DataFrame, key: str, terms_col: str = "terms") -> DataFrame:
    """(key, term, tf): occurrences of each term per row; rows without terms give nothing.

    Each row is counted where it lies: in its sorted terms, equal ones follow each other.
    """
    at = lambda i: F.get("_terms", i)
    places = F.transform("_terms", lambda _, i: i)
    starts = F.filter(places, lambda i: (i == 0) | (at(i) != at(i - 1)))
    runs = F.transform("_starts", lambda start, k: F.struct(
        at(start).alias("term"), (F.coalesce(F.get("_starts", k + 1), F.size("_terms")) - start).cast("bigint").alias("tf")
    ))
    rows = df.select(key, F.array_sort(terms_col).alias("_terms")).select(key, "_terms", starts.alias("_starts"))
    # the outer form, as Spark would test rows for terms before all else, and so form them twice
    return rows.select(key, F.inline_outer(runs)).where("term is not null")


def term_totals(templates: DataFrame, terms_col: str = "terms", weight: str = "weight") -> DataFrame:
    """Per term over weighted templates: ``total`` occurrences and ``df`` rows containing it.

    Each template emits one entry per occurrence and one per distinct term, so
    both sums come from a single explode and one partially aggregated shuffle
    keyed by term.
    """
    t = F.col(terms_col)
    occurrences = F.transform(
        t, lambda x: F.struct(x.alias("term"), F.lit(1).alias("occ"), F.lit(0).alias("doc"))
    )
    documents = F.transform(
        F.array_distinct(t),
        lambda x: F.struct(x.alias("term"), F.lit(0).alias("occ"), F.lit(1).alias("doc")),
    )
    entries = templates.select(
        F.col(weight).alias("_w"), F.explode(F.concat(occurrences, documents)).alias("e")
    )
    return entries.groupBy(F.col("e.term").alias("term")).agg(
        F.sum(F.col("e.occ") * F.col("_w")).alias("total"),
        F.sum(F.col("e.doc") * F.col("_w")).alias("df"),
    )


def vocabulary(totals: DataFrame, max_features: int = MAX_FEATURES) -> DataFrame:
    """The ``max_features`` terms of largest total (ties by term), indexed 0.. in term order."""
    top = totals.orderBy(F.col("total").desc(), F.col("term").asc()).limit(int(max_features))
    return top.select(
        "term",
        (F.row_number().over(Window.orderBy("term")) - 1).cast("int").alias("idx"),
        F.col("total").cast("bigint").alias("total"),
        F.col("df").cast("bigint").alias("df"),
    )


def idf(n_rows: Column, df: Column) -> Column:
    """Smoothed inverse document frequency: ln((1 + n) / (1 + df)) + 1."""
    return F.ln((F.lit(1.0) + n_rows) / (F.lit(1.0) + df)) + F.lit(1.0)


@dataclass(frozen=True)
class TfidfModel:
    """A fitted vocabulary: terms in index order and their IDF weights."""

    terms: tuple[str, ...]
    idf: tuple[float, ...]
    n_rows: int

    @property
    def width(self) -> int:
        return len(self.terms)

    def vocabulary_positions(self, terms_col="terms") -> Column:
        """1-based vocabulary position of each term of a row that is in the vocabulary."""
        t = F.col(terms_col) if isinstance(terms_col, str) else terms_col
        vocab = F.array(*[F.lit(v) for v in self.terms])
        return F.filter(F.transform(t, lambda x: F.array_position(vocab, x)), lambda i: i > 0)

    def transform(self, df: DataFrame, terms_col: str = "terms", out: str = "features") -> DataFrame:
        """Add the L2-normalised TF-IDF vector; a row with no vocabulary term is all zeros."""
        if not self.terms:
            return df.withColumn(out, F.array().cast("array<double>"))
        counts = CountVectorizerModel.from_vocabulary(list(self.terms), inputCol=terms_col, outputCol="_counts")
        weights = ElementwiseProduct(scalingVec=Vectors.dense(self.idf), inputCol="_counts", outputCol="_weighted")
        unit = Normalizer(inputCol="_weighted", outputCol="_unit")
        vectors = unit.transform(weights.transform(counts.transform(df)))
        return vectors.withColumn(out, vector_to_array("_unit")).drop("_counts", "_weighted", "_unit")


def with_terms(templates: DataFrame, text: str = "clean_message") -> DataFrame:
    """Add ``tokens`` and ``terms`` to a table of templates."""
    return templates.withColumn("tokens", tokenize(text)).withColumn("terms", terms("tokens"))


def fit_tfidf(
    weighted_terms: DataFrame, max_features: int = MAX_FEATURES, weight: str = "weight"
) -> tuple[TfidfModel, DataFrame]:
    """Fit the vocabulary and IDF over weighted templates that carry ``terms``.

    Returns the model and the vocabulary table (term, idx, total, df, idf).
    """
    n_rows = weighted_terms.agg(F.sum(weight)).first()[0] or 0
    vocab = vocabulary(term_totals(weighted_terms, "terms", weight), max_features)
    vocab = vocab.withColumn("idf", idf(F.lit(float(n_rows)), F.col("df")))
    rows = vocab.orderBy("idx").collect()  # at most max_features rows
    model = TfidfModel(
        terms=tuple(r["term"] for r in rows),
        idf=tuple(float(r["idf"]) for r in rows),
        n_rows=int(n_rows),
    )
    return model, vocab


def tfidf_by_group(
    weighted_terms: DataFrame, group: list[str], max_features: int = MAX_FEATURES
) -> tuple[DataFrame, DataFrame]:
    """TF-IDF fitted separately for each group (for example each host), in one pass.

    ``weighted_terms`` holds group columns, clean_message, weight and terms.
    Each group gets its own vocabulary of its ``max_features`` most frequent
    terms, its own IDF over its own rows, and vectors as wide as its
    vocabulary. Nothing is collected: vocabularies are joined, not broadcast
    as literals, since their number grows with the groups.

    Returns (templates with ``features``, vocabulary: group, term, idx, total, df, idf).
    """
    t = F.col("terms")
    occurrences = F.transform(
        t, lambda x: F.struct(x.alias("term"), F.lit(1).alias("occ"), F.lit(0).alias("doc"))
    )
    documents = F.transform(
        F.array_distinct(t),
        lambda x: F.struct(x.alias("term"), F.lit(0).alias("occ"), F.lit(1).alias("doc")),
    )
    totals = (
        weighted_terms.select(*group, F.col("weight").alias("_w"),
                              F.explode(F.concat(occurrences, documents)).alias("e"))
        .groupBy(*group, F.col("e.term").alias("term"))
        .agg(F.sum(F.col("e.occ") * F.col("_w")).alias("total"),
             F.sum(F.col("e.doc") * F.col("_w")).alias("df"))
    )
    by_total = Window.partitionBy(*group).orderBy(F.col("total").desc(), F.col("term").asc())
    kept = totals.withColumn("_r", F.row_number().over(by_total)).where(F.col("_r") <= max_features)
    rows_per_group = weighted_terms.groupBy(*group).agg(F.sum("weight").alias("_n"))
    # read twice below (widths and entries); at most max_features rows per group
    vocab = keep(
        kept.withColumn("idx", (F.row_number().over(Window.partitionBy(*group).orderBy("term")) - 1).cast("int"))
        .join(rows_per_group, group)
        .withColumn("idf", idf(F.col("_n").cast("double"), F.col("df")))
        .select(*group, "term", "idx", F.col("total").cast("bigint"), F.col("df").cast("bigint"), "idf")
    )
    widths = vocab.groupBy(*group).agg(F.count(F.lit(1)).cast("int").alias("_width"))
    entries = (
        weighted_terms.select(*group, "clean_message", F.explode("terms").alias("term"))
        .join(vocab.select(*group, "term", "idx", "idf"), [*group, "term"])
        .groupBy(*group, "clean_message", "idx", "idf")
        .agg(F.count(F.lit(1)).alias("tf"))
        .groupBy(*group, "clean_message")
        # sorted by idx so the norm sums in a fixed order: equal templates must get
        # bit-identical vectors, or the forest could split between them
        .agg(
            F.array_sort(F.collect_list(F.struct("idx", (F.col("tf") * F.col("idf")).alias("v"))))
            .alias("_sparse")
        )
    )
    base = weighted_terms.drop("tokens", "terms").join(widths, group, "left").join(
        entries, [*group, "clean_message"], "left"
    )
    width = F.coalesce(F.col("_width"), F.lit(0))
    sparse = F.coalesce(F.col("_sparse"), F.array().cast("array<struct<idx:int,v:double>>"))
    norm = F.sqrt(F.aggregate(sparse, F.lit(0.0), lambda acc, e: acc + e["v"] * e["v"]))
    # scatter each non-zero entry into a zero vector: width x non-zeros steps per row
    zeros = F.when(width > 0, F.array_repeat(F.lit(0.0), width)).otherwise(F.array().cast("array<double>"))
    raw = F.aggregate(
        sparse,
        zeros,
        lambda acc, e: F.transform(acc, lambda x, j: F.when(j == e["idx"], e["v"]).otherwise(x)),
    )
    with_raw = base.withColumn("_raw", raw).withColumn("_norm", norm)
    dense = F.zip_with(
        F.col("_raw"),
        F.array_repeat(F.col("_norm"), width),
        lambda x, n: F.when(n > 0, x / n).otherwise(F.lit(0.0)),
    )
    vectors = with_raw.withColumn("features", dense).drop("_raw", "_norm", "_width", "_sparse")
    return vectors, vocab
