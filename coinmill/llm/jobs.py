"""Jobs that run each operator on a data directory's full tables and report per document or piece."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from coinmill.llm.corpus import in_fold, read_table
from coinmill.llm.decontamination import find_benchmark_matches
from coinmill.llm.encoding import Encoder
from coinmill.llm.exact_dedup import find_exact_duplicates
from coinmill.llm.jaccard_join import jaccard_components
from coinmill.llm.kneser_ney import train_kneser_ney
from coinmill.llm.packing import pack_documents
from coinmill.llm.quality import compute_text_signals, train_quality_model
from coinmill.llm.sharding import SlotMapStore, record_size, shard_records
from coinmill.llm.token_files import read_token_files, write_token_files
from coinmill.llm.toxicity import learn_lexicon, score_toxicity
from coinmill.runtime import materialize_as_parquet, new_work_folder


def assign_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign documents to 40 shards balanced by bytes; ``slot`` is the position in the shard."""
    docs = read_table(spark, data_dir, "documents")
    checksum = F.crc32(F.coalesce("text", F.lit(""))).alias("text_crc32")
    records = docs.select("doc_id", record_size().alias("size"), checksum)
    slot_maps = SlotMapStore(spark, new_work_folder(spark, "slot-maps"))
    return shard_records(records, slot_maps, n_shards=40, size=F.col("size")).select(
        *records.columns,
        F.lit("bytes").alias("law"),
        "shard",
        F.col("position").alias("slot"),
        F.lit(None).cast("int").alias("grown_shard"),
        "virtual_slot",
        "map_version",
    )


def measure_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the words in each document that are covered by 10-word benchmark passages."""
    docs, benchmark = (
        read_table(spark, data_dir, name) for name in ("documents", "benchmark")
    )
    return find_benchmark_matches(docs, benchmark, window_words=10).select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("item_ids").cast("long").alias("n_items"),
        F.sha2(F.array_join("item_ids", ","), 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
    )


def exact_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each document to the canonical one among its exact duplicates, ignoring whitespace."""
    return find_exact_duplicates(read_table(spark, data_dir, "documents"))


def score_with_language_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document with a trigram model trained on 80% of the documents."""
    docs = read_table(spark, data_dir, "documents")
    held_out = in_fold(1, n_folds=5)
    model = train_kneser_ney(
        docs.filter(~held_out), new_work_folder(spark, "language-model"), order=3
    )
    return model.score(docs).select(
        "doc_id",
        held_out.alias("held_out"),
        "n_tokens",
        "n_known",
        F.lit(model.n_tokens).cast("long").alias("train_tokens"),
        "base_score",
        "score",
        "perplexity",
    )


def predict_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's quality, using 75% of those labelled good as positive examples."""
    signals = materialize_as_parquet(
        compute_text_signals(read_table(spark, data_dir, "documents"))
    )
    held_out = in_fold(2, n_folds=4)
    positives = read_table(spark, data_dir, "labels").filter(
        ~held_out & (F.col("quality") == 1)
    )
    return _build_predictions(
        train_quality_model(signals, positives).score(signals), held_out, threshold=0.7
    )


def predict_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity with a lexicon trained on 80% of the labels."""
    docs = read_table(spark, data_dir, "documents")
    held_out = in_fold(0, n_folds=5)
    lexicon = learn_lexicon(
        docs, read_table(spark, data_dir, "labels").filter(~held_out)
    )
    return _build_predictions(score_toxicity(docs, lexicon), held_out, threshold=0.5)


def _build_predictions(
    scores: DataFrame, held_out: Column, threshold: float
) -> DataFrame:
    predicted = (F.col("score") >= threshold).cast("int").alias("predicted")
    return scores.select("doc_id", held_out.alias("held_out"), "score", predicted)


def pack_corpus(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack the documents into 1,024-token sequences and report each piece's position."""
    return build_packing_report(
        pack_documents(read_table(spark, data_dir, "documents"), Encoder(spark))
    )


def build_packing_report(pieces: DataFrame, *extra_cols: str) -> DataFrame:
    """Return the position of each packed piece and a checksum of its token ids."""
    checksum = F.crc32("ids").alias("ids_crc32")
    position_cols = "doc_tokens", "sequence_id", "offset"
    return pieces.select(
        "doc_id", "start", "length", checksum, *position_cols, *extra_cols
    )


def cluster_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster documents whose 3-word shingle sets have a Jaccard similarity of at least 0.9."""
    return jaccard_components(
        read_table(spark, data_dir, "documents"), width=3, threshold=0.9
    )


def build_token_file_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write token ids to Arrow files and return a per-document index of their contents."""
    folder = new_work_folder(spark, "token-files")
    write_token_files(
        read_table(spark, data_dir, "documents"), folder, Encoder(spark), end_id=2
    )
    tokenized = read_token_files(spark, folder)
    return tokenized.select(
        "doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32")
    )
