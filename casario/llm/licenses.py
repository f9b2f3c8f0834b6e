"""Detect license notices with a trained paragraph classifier, using only DataFrame functions.

A multinomial logistic regression over binary unigram and bigram features assigns each paragraph a
license family or the `unknown` class, which covers ordinary text and other licenses. The model's
temperature and the `unknown` bias are calibrated on a holdout set. Each prediction is then
confirmed by matching the paragraph against the predicted family's templates.
"""

import json
from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass, replace

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import CountVectorizerModel
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from casario.llm.corpus import document_key, sanitize_text
from casario.llm.license_texts import (
    LICENSE_FAMILIES,
    UNKNOWN,
    LicenseFamily,
    generate_labelled_paragraphs,
)
from casario.operators.columns import with_column_no_pushdown
from casario.operators.joins import skew_safe_join
from casario.sources.storage import materialize

MIN_TEMPLATE_MATCH = 0.7

# Stop words and numbers are used as features only in bigrams with an informative word.
STOP_WORDS = frozenset(
    "a all alle an and any are as at be by can de der each for from has her if in into is it les"
    " los may new no not of one or os other sont that the this to todos tous und under was with"
    " you your".split()
)

_WORD_CHAR_PATTERN = r"[\p{L}\p{N}]"
_SENTENCE_END_PATTERN = r"[.!?][^\p{L}\p{N}.!?,]*+$"

_HOLDOUT_MODULUS = 5
_TEMPERATURES = (0.5, 0.6, 0.7, 0.85, 1.0, 1.25, 1.5, 2.0, 3.0)
_UNKNOWN_LOGIT_BIASES = (-3.0, -2.0, -1.0, -0.5, 0.0, 0.5, 1.0, 2.0, 3.0)


@dataclass(frozen=True)
class LicenseModel:
    """A fitted license classifier. Its size depends on the templates, not on the corpus."""

    classes: Sequence[str]
    """Class labels: `UNKNOWN` followed by the license families."""
    weights: DataFrame
    """One row per `ngram` in the vocabulary, with its per-class `weights`."""
    bias: Sequence[float]
    cue_words: Sequence[str]
    """Prefilter keywords. A paragraph with none of these has no in-vocabulary n-grams."""
    templates: Mapping[str, Sequence[Sequence[str]]]
    """The n-grams of each template, keyed by family."""
    temperature: float = 1.0

    def logits(self, paragraphs: DataFrame) -> DataFrame:
        """Replace `words` with in-vocabulary `ngrams` and `logits`, grouping by all other columns.

        Paragraphs with no in-vocabulary n-grams are dropped, and duplicate rows are counted once.
        """
        key_cols = [name for name in paragraphs.columns if name != "words"]
        mean_weights = (F.avg(F.col("weights")[i]) for i in range(len(self.classes)))
        raw_logits = (
            F.col("means")[i] * F.size("ngrams") + bias
            for i, bias in enumerate(self.bias)
        )
        return (
            paragraphs.where(F.exists("words", lambda word: word.isin(*self.cue_words)))
            .select(
                *key_cols, F.explode(_extract_ngrams(F.col("words"))).alias("ngram")
            )
            .join(F.broadcast(self.weights), "ngram")
            .groupBy(*key_cols)
            .agg(
                F.collect_set("ngram").alias("ngrams"),
                F.array(*mean_weights).alias("means"),
            )
            .withColumn(
                "logits", F.array(*(logit / self.temperature for logit in raw_logits))
            )
            .drop("means")
        )


def fit_license_model(
    documents: DataFrame,
    families: Mapping[str, LicenseFamily] = LICENSE_FAMILIES,
    max_negative_samples: int = 1_000,
) -> LicenseModel:
    """Train on paragraphs generated from the templates, with corpus paragraphs as negatives.

    At most `max_negative_samples` corpus paragraphs are sampled, and any that resemble a template
    are excluded. The corpus may be empty.
    """
    spark = documents.sparkSession
    classes = [UNKNOWN, *families]
    template_texts = [
        (name, text)
        for name, spec in families.items()
        for text in (*spec.names, *spec.notices)
    ]
    template_texts = _create_labelled_df(spark, template_texts)
    synthetic_df = _create_labelled_df(spark, generate_labelled_paragraphs(families))
    templates = {family: [] for family in families}
    for family, ngrams in template_texts.select(
        "family", _extract_ngrams(F.col("words"))
    ).collect():
        templates[family].append(list(filter(_has_informative_word, ngrams)))
    ngram_rows = (
        template_texts.union(synthetic_df)
        .select(F.explode(_extract_ngrams(F.col("words"))))
        .distinct()
        .collect()
    )
    vocabulary = sorted(
        ngram for (ngram,) in ngram_rows if _has_informative_word(ngram)
    )

    examples_df = synthetic_df.unionByName(
        _sample_negative_examples(documents, templates, max_negative_samples)
    )
    label = F.array_position(F.lit(classes), F.col("family")).cast("int") - 1
    examples_df = materialize(examples_df.select("draw", "words", label.alias("label")))
    is_holdout = F.pmod("draw", F.lit(_HOLDOUT_MODULUS)) == 0

    vectorizer = CountVectorizerModel.from_vocabulary(
        vocabulary, "ngrams", "features", binary=True
    )
    train_df = examples_df.where(~is_holdout).withColumn(
        "ngrams", _extract_ngrams(F.col("words"))
    )
    lr_model = LogisticRegression(
        family="multinomial", regParam=2e-4, standardization=False, maxIter=40
    ).fit(vectorizer.transform(train_df.coalesce(1).sortWithinPartitions("draw")))
    weights = zip(vocabulary, lr_model.coefficientMatrix.toArray().T.tolist())
    model = LicenseModel(
        classes,
        materialize(
            _create_literal_df(spark, weights, ngram="string", weights="array<double>")
        ),
        lr_model.interceptVector.toArray().tolist(),
        [ngram for ngram in vocabulary if " " not in ngram],
        templates,
    )
    return _calibrate_model(model, examples_df.where(is_holdout))


def scan_licenses(
    documents: DataFrame, model: LicenseModel, min_match: float = MIN_TEMPLATE_MATCH
) -> DataFrame:
    """Return one row per document: doc_id, family, probability, families and notices.

    Each line of text is treated as a paragraph. `notices` lists the paragraphs assigned to a
    family, with their zero-based index, probability, overlap with the best-matching template and
    whether they are confirmed (overlap of at least `min_match`). `families` lists the confirmed
    families, and `family` is the most probable one, with ties going to the later paragraph. If none
    is confirmed, as with null or empty text, `family` is `unknown` and `probability` is null.
    Duplicate rows and rows with a null or shared id each get the result for their own text. Other
    columns are ignored, and empty input produces empty output.

    Wrapped lines are also joined and scored as one block, which ends at a sentence-ending line or
    a line with no words. If the block confirms a family that none of its lines confirms alone, it
    is reported at the index of its first line and replaces the lines that add no confirmed evidence
    of their own.
    """
    max_logit = F.array_max("logits")
    predicted_family = F.element_at(
        F.lit(model.classes), F.array_position("logits", max_logit).cast("int")
    )
    scored_df = with_column_no_pushdown(
        model.logits(_split_lines_and_blocks(documents)), "logits", F.col("logits")
    )
    scored_df = scored_df.withColumn("family", predicted_family).where(
        F.col("family") != UNKNOWN
    )
    family_templates = _typed_literal(
        model.templates, "map<string, array<array<string>>>"
    )[F.col("family")]
    scored_df = scored_df.withColumns(
        {
            "probability": F.round(F.exp(max_logit - _log_sum_exp(F.col("logits"))), 6),
            "template_match": _max_template_overlap(F.col("ngrams"), family_templates),
            "evidence": F.array_intersect("ngrams", F.flatten(family_templates)),
        }
    ).withColumn("confirmed", F.col("template_match") >= min_match)

    notice = F.struct(
        "paragraph", "family", "probability", "template_match", "confirmed"
    )
    is_confirmed = F.col("confirmed")
    findings_df = (
        _deduplicate_notices(scored_df)
        .groupBy("key")
        .agg(
            F.max(
                F.when(is_confirmed, F.struct("probability", "paragraph", "family"))
            ).alias("best"),
            F.sort_array(F.collect_set(F.when(is_confirmed, F.col("family")))).alias(
                "families"
            ),
            F.sort_array(F.collect_list(notice)).alias("notices"),
        )
    )
    return skew_safe_join(documents.select(document_key()), findings_df, "key").select(
        "key.doc_id",
        F.coalesce("best.family", F.lit(UNKNOWN)).alias("family"),
        "best.probability",
        *(F.coalesce(name, F.array()).alias(name) for name in ("families", "notices")),
    )


def _split_paragraphs(documents: DataFrame) -> DataFrame:
    """Return one row per line with the document `key`, line index (`paragraph`) and `words`."""
    lines = F.posexplode(F.split(sanitize_text(), "\n")).alias("paragraph", "text")
    lines = documents.select(document_key(), "text").select("key", lines)
    return with_column_no_pushdown(lines, "words", _tokenize(F.col("text"))).drop(
        "text"
    )


def _split_lines_and_blocks(documents: DataFrame) -> DataFrame:
    """Split like `_split_paragraphs`, adding a `joined` row for each block of wrapped lines.

    `block` is the index of the block's first line.
    """
    lines, starts = F.col("lines"), F.col("starts")

    def is_block_start(line_index: Column) -> Column:
        prev_line = F.get(lines, line_index - 1)
        line = F.get(lines, line_index)
        is_mid_sentence = prev_line.rlike(_WORD_CHAR_PATTERN) & ~prev_line.rlike(
            _SENTENCE_END_PATTERN
        )
        return (line_index == 0) | ~(line.rlike(_WORD_CHAR_PATTERN) & is_mid_sentence)

    def build_block(start: Column, block_index: Column) -> Column:
        stop = F.coalesce(F.get(starts, block_index + 1), F.size(lines))
        block_lines = F.slice(lines, start + 1, stop - start)
        return F.struct(start.alias("block"), block_lines.alias("lines"))

    df = documents.select(document_key(), "text")
    df = with_column_no_pushdown(df, "lines", F.split(sanitize_text(), "\n"))
    line_indices = F.sequence(F.lit(0), F.size(lines) - 1)
    df = with_column_no_pushdown(df, "starts", F.filter(line_indices, is_block_start))
    blocks_df = df.select("key", F.inline(F.transform(starts, build_block)))

    joined_text = F.when(F.size(lines) > 1, F.array_join(lines, " "))
    texts = F.posexplode(F.concat(F.array(joined_text), lines)).alias("place", "text")
    df = blocks_df.select("key", "block", texts).where(F.isnotnull("text"))
    paragraph_index = F.col("block") + F.greatest(F.col("place") - 1, F.lit(0))
    df = df.withColumns({"paragraph": paragraph_index, "joined": F.col("place") == 0})
    return with_column_no_pushdown(df, "words", _tokenize(F.col("text"))).drop(
        "place", "text"
    )


def _deduplicate_notices(scored_df: DataFrame) -> DataFrame:
    """Keep a joined block only if it confirms a new family, and drop the lines it supersedes."""
    block_window = Window.partitionBy("key", "block")
    is_joined = F.col("joined")
    is_confirmed = F.col("confirmed")
    family = F.col("family")
    line_families = F.collect_set(F.when(is_confirmed & ~is_joined, family)).over(
        block_window
    )
    scored_df = scored_df.withColumn(
        "anew", is_joined & is_confirmed & ~F.array_contains(line_families, family)
    )
    block_evidence = F.max(F.when(F.col("anew"), F.col("evidence"))).over(block_window)
    is_superseded = block_evidence.isNotNull() & (
        ~is_confirmed | (F.size(F.array_except("evidence", block_evidence)) == 0)
    )
    return scored_df.withColumn("piece", is_superseded).where(
        F.col("anew") | ~(is_joined | F.col("piece"))
    )


def _tokenize(text: Column) -> Column:
    return F.array_remove(F.split(F.lower(text), r"[^\p{L}\p{N}]+"), "")


def _extract_ngrams(words: Column) -> Column:
    """Return distinct unigrams and bigrams. The last word pairs with null, yielding its unigram."""
    next_words = F.slice(words, 2, F.size(words))
    return F.array_union(
        words, F.zip_with(words, next_words, lambda a, b: F.concat_ws(" ", a, b))
    )


def _has_informative_word(ngram: str) -> bool:
    return any(word not in STOP_WORDS and not word.isdigit() for word in ngram.split())


def _max_template_overlap(ngrams: Column, templates: Column) -> Column:
    """Return the highest fraction of any template's n-grams found in the paragraph."""

    def overlap_ratio(template: Column) -> Column:
        return F.try_divide(
            F.size(F.array_intersect(template, ngrams)), F.size(template)
        )

    return F.array_max(F.transform(templates, overlap_ratio))


def _log_sum_exp(logits: Column) -> Column:
    max_logit = F.array_max(logits)
    return max_logit + F.log(
        F.aggregate(logits, F.lit(0.0), lambda acc, z: acc + F.exp(z - max_logit))
    )


def _sample_negative_examples(
    documents: DataFrame, templates: Mapping[str, Sequence], max_rows: int
) -> DataFrame:
    """Sample corpus paragraphs deterministically by hash and label them `UNKNOWN`."""
    sample_modulus = max(documents.count() // max(max_rows, 1), 1)
    all_templates = [template for family in templates.values() for template in family]
    overlap = _max_template_overlap(
        F.col("ngrams"), _typed_literal(all_templates, "array<array<string>>")
    )
    sample_df = (
        _split_paragraphs(
            documents.where(
                F.pmod(F.xxhash64(document_key()), F.lit(sample_modulus)) == 0
            )
        )
        .select(F.xxhash64("key", "paragraph").alias("draw"), "words")
        .orderBy("draw")
        .limit(max_rows)
    )
    negatives_df = with_column_no_pushdown(
        sample_df, "ngrams", _extract_ngrams(F.col("words"))
    ).where(overlap < 0.5)
    return negatives_df.select("draw", "words", F.lit(UNKNOWN).alias("family"))


def _calibrate_model(model: LicenseModel, holdout_df: DataFrame) -> LicenseModel:
    """Grid-search the temperature and `UNKNOWN` bias shift that minimise holdout log loss."""
    adjusted_logits = F.transform(
        "logits",
        lambda z, i: (z + F.when(i == 0, F.col("shift")).otherwise(0)) / F.col("heat"),
    )
    best_params = (
        model.logits(holdout_df)
        .withColumn("heat", F.explode(F.lit(list(_TEMPERATURES))))
        .withColumn("shift", F.explode(F.lit(list(_UNKNOWN_LOGIT_BIASES))))
        .withColumn("logits", adjusted_logits)
        .groupBy("heat", "shift")
        .agg(
            F.avg(_log_sum_exp(F.col("logits")) - F.get("logits", "label")).alias(
                "loss"
            )
        )
        .orderBy("loss", "heat", "shift")
        .first()
    )
    return replace(
        model,
        temperature=best_params.heat,
        bias=[model.bias[0] + best_params.shift, *model.bias[1:]],
    )


def _create_labelled_df(
    spark: SparkSession, paragraphs: Iterable[tuple[str, str]]
) -> DataFrame:
    indexed_rows = ((i, *paragraph) for i, paragraph in enumerate(paragraphs))
    return _create_literal_df(
        spark, indexed_rows, number="long", family="string", text="string"
    ).select(
        F.xxhash64("number").alias("draw"),
        "family",
        _tokenize(F.col("text")).alias("words"),
    )


def _create_literal_df(
    spark: SparkSession, rows: Iterable[tuple], **column_types: str
) -> DataFrame:
    """Build a small DataFrame from a literal, which avoids Python workers on the executors."""
    fields = ", ".join(
        f"{name}: {data_type}" for name, data_type in column_types.items()
    )
    records = [dict(zip(column_types, row)) for row in rows]
    return spark.range(0, 1, 1, 1).select(
        F.inline(_typed_literal(records, f"array<struct<{fields}>>"))
    )


def _typed_literal(value: object, data_type: str) -> Column:
    return F.from_json(F.lit(json.dumps(value)), data_type)
