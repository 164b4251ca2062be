"""From raw documents to token ids: identify languages, drop near duplicates, mix sources, encode.

Every stage takes (spark, docs, data_dir) and returns a table that the next one reads.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlens.llm import byte_bpe, language_id, mixing, near_duplicates
from fleetlens.llm.tables import bound_batches, landed, read_table, sent

# A text has a clear language if that language is so many times as likely as a guess.
LEAST_LIFT = 1.4


def keep_known_languages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents whose text is in one of the languages that the labelled documents have.

    Documents without a language get the one that was identified. At least one document must have both
    a text and a language, since the languages are learnt from them.
    """
    bound_batches(spark)
    model = language_id.fit(docs)
    if model is None:
        if docs.isEmpty():
            return docs
        raise ValueError("no document has both a text with letters and a language to learn from")
    found = docs.withColumn("_found", language_id.identify(F.col("text"), model))
    clear = F.col("_found.score") >= min(LEAST_LIFT / len(model.languages), 0.99)
    return (found.where((F.col("_found.lang_pred") != language_id.UNKNOWN) & clear)
            .withColumn("lang", F.coalesce("lang", "_found.lang_pred")).select(*docs.columns))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document, the one with the smallest id, of each group that shares 80 % of its five-word shingles or more."""
    groups = near_duplicates.near_duplicates(docs, percent=80)
    dropped = sent(landed(groups.where(~F.col("kept")).select("doc_id").distinct(), "dropped-ids"))
    return docs.join(dropped, "doc_id", "left_anti").select(*docs.columns)


def mix_to_weights(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """As many tokens as there are, evened out over forms, languages and sources; small sources repeat.

    The last document of a source is cut where the budget ends.
    """
    text, taken, ranks = F.col("text"), F.col("prefix_tokens"), byte_bpe.rank_file_or_default(None)
    mixed = mixing.mix_sources(docs, [mixing.text_form(text), F.col("lang"), F.col("source")], byte_bpe.token_count(text, ranks))
    ids = byte_bpe.encode(F.when(taken.isNotNull(), text), ranks)
    start = byte_bpe.decode(F.slice(ids, 1, taken.cast("int")), ranks).cast("string")
    # The last token may end inside a character.
    whole = F.rtrim(F.make_valid_utf8(start), F.lit("\ufffd"))
    return mixed.withColumn("text", F.when(taken.isNotNull(), whole).otherwise(text)).select(*docs.columns)


def encode_to_tokens(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Token ids of every document."""
    bound_batches(spark)
    ids = byte_bpe.encode(F.col("text"), byte_bpe.rank_file_or_default(None))
    return docs.select("doc_id", "lang", "source", ids.alias("token_ids")).withColumn("n_tokens", F.size("token_ids").cast("long"))


STAGES = [
    ("language ID", keep_known_languages),
    ("near duplicates", drop_near_duplicates),
    ("mixing", mix_to_weights),
    ("tokens", encode_to_tokens),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages over the table ``documents``; what each returns is written and read again."""
    docs = read_table(spark, data_dir, "documents")
    for name, stage in STAGES:
        docs = landed(stage(spark, docs, data_dir), name.replace(" ", "-"))
    return docs
