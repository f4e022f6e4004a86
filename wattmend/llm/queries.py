"""Predefined queries that run each corpus operator on a full table in a data directory.

Each query returns a summary of the operator's output that is small enough to store and compare across runs.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wattmend.functions.values import holds, alias_columns
from wattmend.llm.bpe import BytePairCodec, vocabulary_path
from wattmend.llm.decontamination import Decontaminator
from wattmend.llm.language import LanguageIdentifier
from wattmend.llm.license_templates import common_templates
from wattmend.llm.licenses import LicenseScanner
from wattmend.llm.lm_scoring import score_documents
from wattmend.llm.maxscore import quantize_vector, top_k
from wattmend.llm.pii import PiiTagger
from wattmend.llm.pii_examples import generate_training_examples
from wattmend.llm.pii_patterns import PATTERNS
from wattmend.llm.simhash import SimHash
from wattmend.llm.token_files import write_token_files
from wattmend.llm.url_filter import apply_url_rules
from wattmend.sources.scratch import new_scratch_path

RANK_FILE = "byte_bpe_50k.tiktoken"
TOKENIZER_FILE = "byte_bpe_50k.json"
END_OF_DOCUMENT_ID = 2

URL_RULES_SQL = """
SELECT * FROM (VALUES
    ('net', '/', 'block'), ('example.net', '/en/', 'allow'), ('example.com', '/de/', 'block'), ('org', '/fr/', 'allow')
) AS rules(host, path, verdict)
"""


def table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def _is_held_out(num_folds: int, fold: int) -> Column:
    return holds(F.crc32(F.col("doc_id").cast("string")) % num_folds == fold)


def _format_spans(spans: Column, label_field: str) -> Column:
    """Format spans as a comma-separated string of ``label:start:end`` entries."""
    return F.array_join(
        F.transform(
            spans,
            lambda span: F.concat_ws(
                ":", span[label_field], span["start"], span["end"]
            ),
        ),
        ",",
    )


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five nearest neighbours by inner product of every 50th embedding, quantized in steps of 1/256."""
    vectors = table(spark, data_dir, "embeddings").select(
        "vec_id", quantize_vector(F.col("embedding"), 256).alias("vector")
    )
    return top_k(vectors.where("vec_id % 50 = 0"), vectors, k=5)


NEAREST_VECTORS_SQL = """
WITH vectors AS (
    SELECT vec_id, list_transform(embedding, lambda x: floor(256 * x::DOUBLE)) AS v FROM embeddings
    WHERE len(list_filter(embedding, lambda x: x IS NULL OR NOT isfinite(x))) = 0
), scored AS (
    SELECT q.vec_id AS query_id, c.vec_id, list_inner_product(q.v, c.v)::BIGINT AS score
    FROM vectors q JOIN vectors c ON c.vec_id <> q.vec_id WHERE q.vec_id % 50 = 0
)
SELECT query_id, (row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id))::INT AS rank, vec_id, score
FROM scored QUALIFY rank <= 5
"""


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's regex match counts, a hash of those matches, and all PII spans including the CRF's."""
    tagged_df = PiiTagger.fit(generate_training_examples(spark)).find(
        table(spark, data_dir, "documents")
    )
    regex_spans = F.filter("pii_spans", lambda span: ~span["learned"])

    def count_matches(kind: str) -> Column:
        return (
            F.size(F.filter(regex_spans, lambda span: span["kind"] == kind))
            .cast("long")
            .alias(f"n_{kind}")
        )

    summary_cols = {
        "base_sha256": F.sha2(_format_spans(regex_spans, "kind"), 256),
        "spans": _format_spans(F.col("pii_spans"), "kind"),
    }
    return tagged_df.select(
        "doc_id",
        *(count_matches(pattern.kind) for pattern in PATTERNS),
        *alias_columns(summary_cols),
    )


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's log-probability under trigram and unigram models trained on 6/7 of the documents."""
    scored_df = score_documents(
        table(spark, data_dir, "documents"), ~_is_held_out(7, 2)
    )
    held_out = (~F.col("is_training")).alias("held_out")
    return scored_df.select(
        "doc_id", held_out, "n_tokens", "n_known", "train_tokens", "base_score", "score"
    )


def byte_pair_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's token count and the hashes of its token ids and decoded bytes."""
    codec = BytePairCodec.load(vocabulary_path(RANK_FILE))
    summary_cols = {
        "n_tokens": F.size("token_ids").cast("long"),
        "ids_sha256": F.sha2(
            F.array_join(F.col("token_ids").cast("array<string>"), " "), 256
        ),
        "decoded_sha256": F.sha2("decoded", 256),
    }
    return codec.decode(codec.encode(table(spark, data_dir, "documents"))).select(
        "doc_id", *alias_columns(summary_cols)
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the allow/block verdict and matching rule for each page's URL. Unmatched URLs are allowed."""
    verdicts_df = apply_url_rules(
        table(spark, data_dir, "pages"), spark.sql(URL_RULES_SQL)
    )
    return verdicts_df.select("page_id", "host", "path", "rule", "verdict")


_LOWER_SQL = "translate({}, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')"

URL_VERDICTS_SQL = f"""
WITH rules AS ({URL_RULES_SQL}), parts AS (
    SELECT page_id, regexp_extract(coalesce(url, ''), '://([^/?#]*)([^?#]*)', ['host', 'path']) AS part FROM pages
), urls AS (SELECT page_id, {_LOWER_SQL.format("part.host")} AS host, part.path AS path FROM parts)
SELECT page_id, u.host, u.path, r.host || r.path AS rule, coalesce(r.verdict, 'allow') AS verdict
FROM urls u LEFT JOIN rules r ON ends_with('.' || u.host, '.' || r.host) AND starts_with(u.path, r.path)
QUALIFY row_number() OVER (PARTITION BY page_id ORDER BY length(rule) DESC) = 1
"""


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's count of words covered by benchmark 10-grams and a hash of the matching item ids."""
    scanned_df = Decontaminator(table(spark, data_dir, "benchmark")).scan(
        table(spark, data_dir, "documents")
    )
    summary_cols = {
        "n_items": F.size("item_ids").cast("long"),
        "items_sha256": F.sha2(F.array_join("item_ids", ","), 256),
        "contaminated": F.col("n_hit") > 0,
    }
    return scanned_df.select("doc_id", "n_words", "n_hit", *alias_columns(summary_cols))


_WORDS_SQL = rf"""regexp_extract_all({_LOWER_SQL.format("coalesce(text, '')")}, '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+')"""

BENCHMARK_OVERLAP_SQL = f"""
WITH docs AS (SELECT doc_id, {_WORDS_SQL} AS words FROM documents),
items AS (SELECT item_id::VARCHAR AS item, {_WORDS_SQL} AS words, least(len(words), 10) AS n FROM benchmark),
windows AS (
    SELECT item, n, unnest([words[i : i + n - 1] FOR i IN range(1, len(words) - n + 2)]) AS gram FROM items WHERE n > 0
), starts AS (
    SELECT doc_id, first, list(word) OVER (PARTITION BY doc_id ORDER BY first ROWS BETWEEN 0 FOLLOWING AND 9 FOLLOWING)
        AS ahead
    FROM (SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS first FROM docs)
), grams AS (
    SELECT doc_id, first, ahead[:n] AS gram FROM starts JOIN (SELECT DISTINCT n FROM windows) ON n <= len(ahead)
), hits AS (
    SELECT doc_id, count(DISTINCT word) AS n_hit, list_sort(list(DISTINCT item)) AS items
    FROM (SELECT doc_id, item, unnest(range(first, first + n)) AS word FROM grams JOIN windows USING (gram))
    GROUP BY doc_id
)
SELECT doc_id, len(words) AS n_words, coalesce(n_hit, 0) AS n_hit, coalesce(len(items), 0) AS n_items,
    sha256(coalesce(array_to_string(items, ','), '')) AS items_sha256, hits.n_hit IS NOT NULL AS contaminated
FROM docs LEFT JOIN hits USING (doc_id)
"""


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's fingerprint and the smallest id in its connected component (Hamming distance <= 2)."""
    groups_df = SimHash(shingle_words=3, max_distance=2).groups(
        table(spark, data_dir, "documents")
    )
    return groups_df.withColumn(
        "fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    )


def license_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the licenses each document names or quotes, their spans, and the highest template coverage (0 if none)."""
    scanned_df = LicenseScanner(common_templates()).scan(
        table(spark, data_dir, "documents")
    )
    matches = F.col("license_matches")
    summary_cols = {
        "n_matches": F.size(matches).cast("long"),
        "licenses": F.array_join(
            F.sort_array(F.array_distinct(matches["license"])), ","
        ),
        "coverage": F.coalesce(F.array_max(matches["coverage"]), F.lit(0.0)),
        "spans": _format_spans(matches, "license"),
    }
    return scanned_df.select("doc_id", *alias_columns(summary_cols))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's predicted language and language spans, using a model trained on 2/3 of the documents."""
    docs = table(spark, data_dir, "documents")
    held_out = _is_held_out(3, 1)
    predictions_df = LanguageIdentifier.fit(docs.where(~held_out)).identify(docs)
    spans = _format_spans(F.col("lang_spans"), "lang").alias("spans")
    return predictions_df.select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score", spans
    )


def token_file_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the documents to compressed token files, then read back each document's offset, length and checksum."""
    docs = table(spark, data_dir, "documents")
    output_dir = new_scratch_path(spark, "token-files")
    tokens_df = write_token_files(
        docs, output_dir, vocabulary_path(TOKENIZER_FILE), END_OF_DOCUMENT_ID
    ).read(packed=True)
    return tokens_df.selectExpr(
        "doc_id",
        "start",
        "length(token_ids) div 4 AS n_tokens",
        "crc32(token_ids) AS ids_crc32",
    )
