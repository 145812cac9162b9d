"""Classifiers for two labels often missing from the sources: care level and provider class."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from aforo.functions.text import NOT_REPORTED, fold_text
from aforo.operators.dedup import last_per_key
from aforo.operators.joins import lookup_join
from aforo.operators.sizing import materialize_if_large
from aforo.plans.learning.holdout import holdout, in_training
from aforo.plans.learning.linear import feature_array, fit_log_odds
from aforo.plans.model.dimensions import providers
from aforo.plans.reports.series import SERVICE, get_latest_reports
from aforo.schemas import CAPACITY, PROVIDERS, REGISTRY
from aforo.sinks.scratch import checkpoint, materialize
from aforo.sources.tables import read_table

CARE_LEVELS = ("1", "2", "3")

# Pseudo-count per term, split across classes by their priors, to limit the weight of rare words.
_SMOOTHING_STRENGTH = 5


def _get_declared_levels(capacity: DataFrame) -> DataFrame:
    labelled = capacity.filter(F.col("num_nivel_atencion").isin(*CARE_LEVELS))
    return labelled.groupBy(F.col("c_digo_sede").alias("sede")).agg(
        F.max_by(F.col("num_nivel_atencion").cast("int"), CAPACITY.key).alias(
            "nivel_declarado"
        ),
        F.max(CAPACITY.key).alias("stated_in"),
    )


def _build_site_features(capacity: DataFrame) -> DataFrame:
    """Build site features from the service count and each service's size relative to its mean."""
    site_services = materialize(
        get_latest_reports(capacity, ())
        .join(_get_declared_levels(capacity), "sede", "left")
        .select(
            "sede",
            *SERVICE,
            "nivel_declarado",
            holdout("nivel_declarado", "stated_in"),
            F.expr("if(cantidad > 0, ln(cantidad), NULL) AS size"),
        )
    )
    service_means = (
        site_services.filter(in_training())
        .groupBy(*SERVICE)
        .agg(F.avg("size").alias("usual"))
    )
    features = [
        "count(*)",
        "ln(count(*))",
        "avg(size - usual)",
        "sum(size - usual)",
        "min(size - usual)",
        "max(size - usual)",
        "avg(usual)",
    ]
    return (
        lookup_join(
            site_services, materialize_if_large(service_means), SERVICE, ["sede"]
        )
        .groupBy("sede", "nivel_declarado", "conjunto")
        .agg(feature_array(features))
    )


def estimate_care_levels(capacity: DataFrame) -> DataFrame:
    """Predict each site's care level from current capacity with multinomial logistic regression."""
    site_features = checkpoint(_build_site_features(capacity))
    training = site_features.filter(in_training())
    prediction = F.lit(None)
    if not training.isEmpty():
        label = F.col("nivel_declarado") - 1
        log_odds = F.array(
            *fit_log_odds(
                training, label, family="multinomial", regParam=0.01, tol=1e-3
            )
        )
        prediction = F.array_position(log_odds, F.array_max(log_odds))
    return site_features.select(
        "sede",
        "nivel_declarado",
        "conjunto",
        prediction.cast("int").alias("nivel_estimado"),
    )


def _extract_name_terms() -> Column:
    """Return the distinct words of a provider's name, plus word count and legal nature terms."""
    words = F.regexp_extract_all(
        fold_text("prestador_nombre"), F.lit(r"[\p{L}\p{N}.]+"), 0
    )
    words = F.coalesce(words, F.array())
    metadata_terms = F.array(
        F.format_string("nature=%s", fold_text("naturaleza_juridica")),
        F.format_string("words=%d", F.size(words)),
    )
    return F.array_union(words, metadata_terms)


def _compute_term_log_odds(training: DataFrame, priors: DataFrame) -> DataFrame:
    """Compute the log-odds contribution of each ``term`` to each class it occurs with.

    A term's class distribution is smoothed towards the priors. This penalizes all of its unobserved
    classes equally, so they need no rows.
    """
    term_counts = (
        training.select(
            "clase_declarada", F.explode(_extract_name_terms()).alias("term")
        )
        .groupBy("term", "clase_declarada")
        .count()
    )
    return lookup_join(term_counts, priors, ["clase_declarada"], ["term"]).selectExpr(
        "term",
        "clase_declarada AS clase_estimada",
        "prior",
        f"ln(1 + count / ({_SMOOTHING_STRENGTH} * prior)) AS evidence",
    )


def estimate_provider_classes(provider_dim: DataFrame) -> DataFrame:
    """Predict provider classes with Naive Bayes over name words, word count and legal nature.

    The model is a table of counts by term and class that is joined to the terms, so it scales to
    any number of either. A name with no known terms falls back to the most frequent class.
    """
    input_cols = ["prestador_nombre", "naturaleza_juridica"]
    declared_class = F.col("clase_prestador")
    examples = materialize(
        provider_dim.withColumn(
            "clase_declarada",
            F.when(~declared_class.isin(NOT_REPORTED, ""), declared_class),
        )
        .select(PROVIDERS.key, *input_cols, "clase_declarada")
        .select("*", holdout("clase_declarada", PROVIDERS.key))
    )
    training = examples.filter(in_training())
    prior = F.count("*") / training.agg(F.count("*")).scalar()
    priors = materialize(training.groupBy("clase_declarada").agg(prior.alias("prior")))
    names = examples.select(*input_cols).distinct()
    terms = names.withColumn("term", F.explode(_extract_name_terms()))
    class_scores = (
        lookup_join(
            terms,
            materialize(_compute_term_log_odds(training, priors)),
            ["term"],
            input_cols,
            "inner",
        )
        .groupBy(*input_cols, "clase_estimada")
        .agg(F.expr("round(ln(max(prior)) + sum(evidence), 9) AS odds"))
    )
    top_classes = last_per_key(class_scores, input_cols, "odds", "clase_estimada")
    majority_class = priors.agg(
        F.expr("max(struct(prior, clase_declarada)).clase_declarada")
    ).scalar()
    prediction = F.coalesce("clase_estimada", majority_class).alias("clase_estimada")
    return lookup_join(examples, top_classes, input_cols, [PROVIDERS.key]).select(
        PROVIDERS.key, "clase_declarada", "conjunto", prediction
    )


def care_level_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate every site's care level from its capacity, alongside its declared level, if any.

    A fifth of the labelled sites are held out as a test set (``conjunto`` 'PRUEBA'), so the
    accuracy of ``nivel_estimado`` can be measured from the output.
    """
    return estimate_care_levels(read_table(spark, data_dir, CAPACITY))


def provider_class_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate every provider's class from its name and legal nature.

    A fifth of the labelled providers are held out as a test set (``conjunto`` 'PRUEBA'), so the
    accuracy of ``clase_estimada`` can be measured from the output.
    """
    return estimate_provider_classes(providers(read_table(spark, data_dir, REGISTRY)))
