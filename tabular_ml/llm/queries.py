"""The text operators applied to the ``documents`` and ``pages`` tables of a data folder.

Every function takes (spark, data_dir) and returns one result table with stable digests of what
its operator found, over all rows of the table.
"""

from __future__ import annotations

import hashlib
import os

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tabular_ml.llm import imatch
from tabular_ml.llm.decontamination import contaminated_documents
from tabular_ml.llm.extraction import extract_main_text
from tabular_ml.llm.jaccard_join import similar_documents
from tabular_ml.llm.neighbours import with_next
from tabular_ml.llm.packing import pack_documents
from tabular_ml.llm.personal_data import PATTERN_KINDS, find_personal_data
from tabular_ml.llm.piece_encoding import encode_documents
from tabular_ml.llm.substring_dedup import remove_repeats
from tabular_ml.llm.toxicity import fit_toxicity, score_toxicity
from tabular_ml.llm.url_filter import Rule, judge_urls
from tabular_ml.llm.warc import archive_pages

URL_RULES = [Rule("block", "net/"), Rule("allow", "example.net/en/"), Rule("block", "example.com/de/"),
             Rule("allow", "org/fr/")]


def _read(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{table}.parquet")


def tokenizer_path() -> str:
    """The byte-level tokenizer in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def piece_model_path() -> str:
    """The SentencePiece model in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts and positions of the personal data in each document."""
    found = find_personal_data(_read(spark, data_dir, "documents").select("doc_id", "text"))
    fixed = F.filter("spans", lambda s: s["kind"].isin(*PATTERN_KINDS))

    def joined(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    def count(kind: str) -> Column:
        return F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    return found.select("doc_id", *map(count, PATTERN_KINDS), F.sha2(joined(fixed), 256).alias("base_sha256"),
                        joined(F.col("spans")).alias("spans"))


def fingerprints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprints of each document and of an edited copy, and how alike they are.

    The copy's last third is replaced by the start of the next document by descending id.
    """
    docs = _read(spark, data_dir, "documents").select("doc_id", "text")
    lexicon = imatch.telling_terms(docs)

    def compare(table: pa.Table) -> pa.Table:
        texts = table.column("text").to_pylist()
        cut = [len(t) // 3 for t in texts]
        edited = [t[:len(t) - n] + after[:n] for t, n, after in zip(texts, cut, texts[1:], strict=False)]
        fingerprinter = imatch.Fingerprinter(lexicon)
        own, changed = fingerprinter(pa.array(texts)), fingerprinter(pa.array(edited, pa.string()))
        return pa.table({
            "doc_id": table.column("doc_id").slice(0, len(edited)),
            "n_chars": pa.array([len(t) for t in texts[:-1]], pa.int64()),
            "edited_sha256": pa.array([hashlib.sha256(t.encode()).hexdigest() for t in edited], pa.string()),
            "fingerprint": pa.array([x.tobytes().hex() for x in own[:-1]], pa.string()),
            "edited_fingerprint": pa.array([x.tobytes().hex() for x in changed], pa.string()),
            "near_edited": pa.array(imatch.likeness(own[:-1], changed)),
            "near_next": pa.array(imatch.likeness(own[:-1], own[1:])),
        })

    return with_next(docs, compare, "doc_id long, n_chars long, edited_sha256 string, fingerprint string, "
                                    "edited_fingerprint string, near_edited double, near_next double")


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Block or allow each page by its address."""
    return judge_urls(_read(spark, data_dir, "pages"), URL_RULES)


def unrepeated_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is left of each document without the 13-word passages that earlier documents have."""
    kept = remove_repeats(_read(spark, data_dir, "documents"))
    return kept.select("doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256"))


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents that hold benchmark items, word for word or with other names and numbers."""
    return contaminated_documents(_read(spark, data_dir, "documents"), _read(spark, data_dir, "benchmark"))


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents that similarities of 0.85 or more over four-word shingles connect."""
    return similar_documents(_read(spark, data_dir, "documents"), length=4, percent=85)


def toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity of each document, by a model that never saw the labels of a fifth of them."""
    docs = _read(spark, data_dir, "documents").select("doc_id", "text")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 5 == 0, F.lit(True))
    model = fit_toxicity(docs, _read(spark, data_dir, "labels").where(~held_out))
    return score_toxicity(docs, model).select("doc_id", held_out.alias("held_out"), "score",
                                              (F.col("score") >= 0.5).cast("int").alias("predicted"))


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The main text of each web page."""
    return extract_main_text(_read(spark, data_dir, "pages")).withColumn("n_chars", F.length("text").cast("long"))


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Records of all pages as read back from WARC archives."""
    return archive_pages(_read(spark, data_dir, "pages")).drop("payload", "url")


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Token pieces of all documents packed into sequences of 1024."""
    return pack_documents(_read(spark, data_dir, "documents"), tokenizer_path())


def encoded_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Digests of each document's pieces and of the text they decode to, and the bytes they cover."""
    encoded = encode_documents(_read(spark, data_dir, "documents"), piece_model_path(), decoded=True)
    ids = F.array_join(F.col("ids").cast("array<string>"), ",")
    return encoded.select(
        "doc_id", F.size("ids").cast("long").alias("n_tokens"), F.sha2(ids, 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"), F.element_at("bounds", -1).cast("long").alias("n_bytes"))
