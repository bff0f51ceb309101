"""Jobs of the clause index, search and cited answers.

Two answer paths exist. The hosted path reads the raw responses of a search
service (``search_responses``) and turns them into hits, contexts, messages,
sources and statuses. The offline path searches ``index_chunks`` itself with
the default text vectors and answers every question end to end.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clausewise.operators import answers, chunks, densesearch, feedback, models, responses, textsearch, vectorsearch
from clausewise.session import work_dir
from clausewise.sources.tables import materialize, read_table, write_table

# Question vectors are the embedding rows with an id below these bounds.
EXACT_QUESTION_IDS = 4
APPROX_QUESTION_IDS = 100

# Most ids of cited chunks that are broadcast to the index.
BROADCAST_CHUNK_IDS = 2_000_000

HIT_COLUMNS = ["query_id", "rank", "chunk_id", "score", "chunk_text", "document_name", "page_id", "element_type", "confidence_score"]


def build_chunks(spark: SparkSession, tables_dir: str) -> DataFrame:
    return chunks.build_chunks(read_table(spark, tables_dir, "contract_elements"))


def embed_chunks(spark: SparkSession, tables_dir: str) -> DataFrame:
    return textsearch.embed_chunks(read_table(spark, tables_dir, "index_chunks"))


def search_text(spark: SparkSession, tables_dir: str) -> DataFrame:
    return textsearch.search_text(read_table(spark, tables_dir, "questions"), read_table(spark, tables_dir, "index_chunks"))


def _embedding_split(spark: SparkSession, tables_dir: str, bound: int):
    emb = vectorsearch.prepare(read_table(spark, tables_dir, "embeddings"), "vec_id", "embedding")
    return emb.where(F.col("id") < bound), emb.where(F.col("id") >= bound)


def search_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    vectors = read_table(spark, tables_dir, "embeddings").select(F.col("vec_id").alias("id"), F.col("embedding").alias("v"))
    asked = vectors.where(F.col("id") < EXACT_QUESTION_IDS).select(F.col("id").alias("query_id"), F.lit(5).alias("k"), "v")
    hits = densesearch.dense_hits(asked, vectors.where(F.col("id") >= EXACT_QUESTION_IDS), decimals=12)
    return hits.select(F.col("query_id").alias("query_vec_id"), F.col("rank").cast("int"), F.col("chunk_id").alias("vec_id"), "score")


def search_vectors_approx(spark: SparkSession, tables_dir: str) -> DataFrame:
    questions, index = _embedding_split(spark, tables_dir, APPROX_QUESTION_IDS)
    return vectorsearch.approx_search(questions, index, 10)


def semantic_clause_search(spark: SparkSession, tables_dir: str, embed=None) -> DataFrame:
    """The clauses closest in meaning to each question, with their lineage; also writes a cited answer per question.

    Stored vectors of chunks and questions are compared. ``embed(texts) -> vectors`` makes the questions'
    vectors instead, if it is given; it must be the model that made those of the chunks.
    """
    index = read_table(spark, tables_dir, "index_chunks")
    asked = read_table(spark, tables_dir, "questions").where(F.col("query_text") != "")
    if embed:
        asked = asked.withColumn("embedding", models.embedding_column(F.col("query_text"), embed))
    else:
        asked = asked.join(read_table(spark, tables_dir, "question_vectors"), "query_id")
    asked = asked.select("query_id", F.coalesce("num_results", F.lit(5)).alias("k"), F.col("embedding").alias("v"))
    stored = read_table(spark, tables_dir, "chunk_vectors").join(index.select("chunk_id"), "chunk_id", "left_semi")
    hits = densesearch.shared_hits(asked, stored.select(F.col("chunk_id").alias("id"), F.col("embedding").alias("v")))
    found = materialize(hits.join(index, "chunk_id").select(*HIT_COLUMNS), "semantic-hits")
    write_table(answers.extractive_answers(found), "semantic_answers", f"{work_dir(spark, 'answers')}/semantic_answers", "gold", "Cited answer per question from the clauses closest in meaning")
    return found


def _hits(spark: SparkSession, tables_dir: str) -> DataFrame:
    return responses.parse_hits(read_table(spark, tables_dir, "search_responses"))


def parse_search_responses(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _hits(spark, tables_dir)


def hit_similarity(spark: SparkSession, tables_dir: str) -> DataFrame:
    return responses.hit_similarity(_hits(spark, tables_dir))


def rag_context(spark: SparkSession, tables_dir: str) -> DataFrame:
    return answers.rag_context(_hits(spark, tables_dir))


def rag_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    context = answers.rag_context(_hits(spark, tables_dir))
    return answers.rag_messages(read_table(spark, tables_dir, "questions"), context)


def rag_answer_extractive(spark: SparkSession, tables_dir: str) -> DataFrame:
    return answers.extractive_answers(_hits(spark, tables_dir))


def rag_status(spark: SparkSession, tables_dir: str) -> DataFrame:
    return responses.question_status(read_table(spark, tables_dir, "questions"), read_table(spark, tables_dir, "search_responses"))


def rag_sources(spark: SparkSession, tables_dir: str) -> DataFrame:
    hits = _hits(spark, tables_dir)
    with_sim = hits.withColumn("similarity", responses.similarity(F.col("distance")))
    return answers.source_list(with_sim)


def answer_table(
    questions: DataFrame,
    index: DataFrame,
    generator: answers.Generator | None = None,
    chunk_terms: DataFrame | None = None,
    found: DataFrame | None = None,
    prepared: textsearch.TextIndex | None = None,
) -> tuple[DataFrame, DataFrame]:
    """Answer every question against ``index``: (answers, sources).

    answers: (query_id, status, n_hits, answer) with status skipped,
    no_results, answered or model_error (with ``error``). sources: (query_id,
    rank, chunk_id, score, page_id, document_name). Without a generator the
    answer is the extractive default; with one, the generator is called once
    per answered question and a failure keeps the sources. ``found`` may hold
    hits already computed by ``textsearch.search_text``.
    """
    if found is None:
        found = materialize(textsearch.search_text(questions, index, chunk_terms, prepared=prepared), "hits")
    # Hits name few of the chunks, and only the texts of these are sent to them.
    cited = found.select("chunk_id").distinct()
    cited = F.broadcast(cited) if cited.count() <= BROADCAST_CHUNK_IDS else cited
    texts = index.select("chunk_id", "page_id", "document_name", "chunk_text", "element_type").join(cited, "chunk_id", "left_semi")
    sources = found.join(materialize(texts, "cited-chunks"), "chunk_id")
    counts = sources.groupBy("query_id").agg(F.count(F.lit(1)).cast("int").alias("_n"))
    if generator is None:
        text = answers.extractive_answers(sources).withColumn("_err", F.lit(None).cast("string"))
    else:
        context = answers.rag_context(sources)
        msgs = answers.rag_messages(questions, context)
        text = answers.generate_answers(msgs, generator).withColumnRenamed("error", "_err")
    skipped = F.col("query_text").isNull() | (F.length("query_text") == 0)
    table = questions.select("query_id", "query_text").join(counts, "query_id", "left").join(text, "query_id", "left")
    status = (
        F.when(skipped, F.lit("skipped"))
        .when(F.coalesce(F.col("_n"), F.lit(0)) == 0, F.lit("no_results"))
        .when(F.col("_err").isNotNull(), F.lit("model_error"))
        .otherwise(F.lit("answered"))
    )
    result = table.select(
        "query_id",
        status.alias("status"),
        F.when(skipped, F.lit(0)).otherwise(F.coalesce(F.col("_n"), F.lit(0))).cast("int").alias("n_hits"),
        F.when(~skipped & (F.col("_n") > 0), F.col("answer")).alias("answer"),
        F.col("_err").alias("error"),
    )
    return result, sources.select("query_id", "rank", "chunk_id", "score", "page_id", "document_name")


def answer_questions(spark: SparkSession, tables_dir: str, generator: answers.Generator | None = None) -> DataFrame:
    """Answer all questions offline and write the answers and sources tables."""
    out = work_dir(spark, "answers")
    questions, index = read_table(spark, tables_dir, "questions"), read_table(spark, tables_dir, "index_chunks")
    hits = textsearch.search_text(questions, index)
    hits.write.mode("overwrite").parquet(f"{out}/hits")
    result, sources = answer_table(questions, index, generator, found=spark.read.parquet(f"{out}/hits"))
    write_table(sources, "answer_sources", f"{out}/answer_sources", "gold", "Cited sources of each answered question")
    written = write_table(result, "answers", f"{out}/answers", "gold", "Answer and status of each question")
    return written.select("query_id", "status", "n_hits", "answer")


def sync_search_index(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Publish ``index_chunks`` as the current index version, then sync it to the built chunks."""
    from clausewise.plans import index_sync

    root = work_dir(spark, "index")
    index_sync.publish(spark, root, read_table(spark, tables_dir, "index_chunks"))
    source = chunks.build_chunks(read_table(spark, tables_dir, "contract_elements"))
    return index_sync.sync(spark, root, source)


def embed_chunks_model(spark: SparkSession, tables_dir: str, embedder=None) -> DataFrame:
    """Dense vectors of all index chunks and questions from a supplied embedder."""
    from clausewise.operators import models

    model = embedder or models.hashing_embedder()
    return models.embed_texts(read_table(spark, tables_dir, "index_chunks"), read_table(spark, tables_dir, "questions"), model)


def rag_answer_model(spark: SparkSession, tables_dir: str, generator=None) -> DataFrame:
    """Answers from a supplied chat model over each question's messages: (query_id, answer, error)."""
    from clausewise.operators import models

    context = answers.rag_context(_hits(spark, tables_dir))
    messages = answers.rag_messages(read_table(spark, tables_dir, "questions"), context)
    return answers.generate_answers(messages, generator or models.excerpt_generator)


def index_freshness(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How current the clause index is for each document."""
    return chunks.index_freshness(read_table(spark, tables_dir, "contract_elements"), read_table(spark, tables_dir, "index_chunks"))


def question_outcomes_by_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily counts of question outcomes (answered, no results, syncing, errors, skipped)."""
    return responses.outcomes_by_day(read_table(spark, tables_dir, "questions"), read_table(spark, tables_dir, "search_responses"))


def answer_feedback(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which types of questions, and which documents behind the answers, users rate well or badly."""
    return feedback.answer_feedback(read_table(spark, tables_dir, "answer_ratings"), _hits(spark, tables_dir))
