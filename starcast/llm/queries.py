"""Predefined queries that apply each corpus operator to a full stored table."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starcast.llm import corpus
from starcast.llm.corpus import held_out, read_table, tokenizer_path
from starcast.llm.exact_dedup import find_exact_duplicates
from starcast.llm.language import fit_language_model
from starcast.llm.mixing import mix_sources
from starcast.llm.nearest import nearest_neighbours
from starcast.llm.secret_scan import BASE_RULES, scan_secrets
from starcast.llm.sentence_pieces import encode_pieces
from starcast.llm.simhash import find_near_duplicates
from starcast.llm.token_files import TokenFormat, read_token_files, write_token_files
from starcast.llm.url_filter import classify_pages
from starcast.session import new_temp_path


def embedding_neighbours(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the top 20 neighbours by inner product for each vector whose id is divisible by 20."""
    vectors = read_table(spark, sf_dir, "embeddings")
    return nearest_neighbours(vectors, vectors.filter(F.col("vec_id") % 20 == 0), k=20)


def url_verdicts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Classify each page as allowed or blocked, by a direct rule match or through its aliases."""
    return classify_pages(read_table(spark, sf_dir, "pages"), corpus.URL_RULES)


def piece_round_trip(
    spark: SparkSession, sf_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document's SentencePiece token count and digests of its token ids and decoded text."""
    model_path = tokenizer_path(corpus.PIECE_MODEL, tokenizer_dir)
    encoded = encode_pieces(
        read_table(spark, sf_dir, "documents"), model_path, ["packed_ids", "decoded"]
    )
    return encoded.select("doc_id", *corpus.piece_digests())


def document_languages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Predict each document's language, excluding held-out documents from training."""
    docs = read_table(spark, sf_dir, "documents")
    predictions = fit_language_model(docs.filter(~held_out())).identify(docs)
    return predictions.select(
        "doc_id", held_out().alias("held_out"), "lang_pred", "score", "code_bits"
    )


def quality_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Predict each document's probability of being high quality, excluding held-out labels from training."""
    docs = read_table(spark, sf_dir, "documents")
    score = corpus.train_quality_model(docs, sf_dir).score()
    scored = docs.select("doc_id", held_out().alias("held_out"), score.alias("score"))
    return scored.withColumn(
        "predicted", (F.col("score") >= corpus.QUALITY_THRESHOLD).cast("int")
    )


def token_file_round_trip(
    spark: SparkSession,
    sf_dir: str,
    output_path: str | None = None,
    tokenizer_dir: str | None = None,
) -> DataFrame:
    """Write all documents to token files, then read back each document's offset, token count and checksum."""
    output_dir = output_path or new_temp_path(spark, "tokens")
    tokenizer_file = tokenizer_path(corpus.WORD_TOKENIZER, tokenizer_dir)
    token_format = TokenFormat(tokenizer_file, corpus.END_OF_DOCUMENT_ID, by_word=True)
    write_token_files(read_table(spark, sf_dir, "documents"), output_dir, token_format)
    stored_docs = read_token_files(spark, output_dir)
    return stored_docs.select(
        "doc_id", "start", "n_tokens", F.crc32("packed_ids").alias("ids_crc32")
    )


def secret_spans(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's secrets as `kind:start:end`, with counts and a digest of the base rule matches."""

    def filter_by_kind(*kinds: str) -> Column:
        return F.filter("secrets", lambda span: span["kind"].isin(*kinds))

    def format_spans(spans: Column) -> Column:
        return F.array_join(
            F.transform(
                spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])
            ),
            ",",
        )

    base_kinds = [rule.kind for rule in BASE_RULES]
    return scan_secrets(read_table(spark, sf_dir, "documents")).select(
        "doc_id",
        *(
            F.size(filter_by_kind(kind)).cast("long").alias(f"n_{kind}")
            for kind in base_kinds
        ),
        F.sha2(format_spans(filter_by_kind(*base_kinds)), 256).alias("base_sha256"),
        format_spans(F.col("secrets")).alias("spans"),
    )


def source_mix(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Report how many words each document contributes to a corpus-sized mix with source weights 5, 2 and 1."""
    docs = read_table(spark, sf_dir, "documents")
    return mix_sources(
        docs, corpus.SOURCE_WEIGHTS, max_epochs=corpus.MAX_EPOCHS
    ).report()


def near_duplicates(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's hexadecimal SimHash and the smallest id in its near-duplicate cluster."""
    clusters = find_near_duplicates(
        read_table(spark, sf_dir, "documents"), corpus.SIMHASH
    )
    return clusters.withColumn(
        "fingerprint", F.lpad(F.lower(F.hex("fingerprint")), 16, "0")
    )


def exact_duplicates(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's exact-duplicate group, marking the row with the largest id as kept."""
    return find_exact_duplicates(
        read_table(spark, sf_dir, "documents"), digest_all=True
    )
