"""Queries that extract features from listing text, paint names, option lists and dates."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from forecourt.functions.colours import FRENCH_COLOURS
from forecourt.models.language import LanguageDetector
from forecourt.operators import row_features
from forecourt.operators.adjectives import ADJECTIVE_ENDINGS, list_adjectives
from forecourt.operators.paints import parse_paint_names
from forecourt.queries.standard import list_sql
from forecourt.sources.schemas import LISTING, TEXT
from forecourt.sources.scratch import scratch_path
from forecourt.sources.warehouse import Warehouse

LISTING_TEXT_COLUMNS = [
    field.name
    for field in LISTING
    if field.dataType == TEXT and field.name != "reference"
]

_SPACE_CLASS = r"\t-\r\x{85}\pZ"


def clean_listing_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lowercase all listing text and derive the postcode area and motor type."""
    listing_text = Warehouse(spark, data_dir)["listing_snapshots"].select(
        "reference", "date_snapshot", *LISTING_TEXT_COLUMNS
    )
    return row_features.with_text_codes(row_features.lowercase_text(listing_text))


def _words_sql(text: str) -> str:
    return f"regexp_extract_all({text}, '[^{_SPACE_CLASS}]+')"


def cleaned_sql(listings_sql: str, extra_text_columns: tuple[str, ...] = ()) -> str:
    """Build SQL that lowercases listing text and adds the postcode area and motor type."""
    lowercase_exprs = ", ".join(
        f"lower({name}) AS {name}"
        for name in (*LISTING_TEXT_COLUMNS, *extra_text_columns)
    )
    motor_words = _words_sql("vehicle_motorization")
    return f"""
    SELECT *, left(zip_code, 2) AS zip_prefix, if(len({motor_words}) = 3, {motor_words}[2], NULL) AS motor_type
    FROM (SELECT * REPLACE ({lowercase_exprs}) FROM ({listings_sql}))"""


CLEAN_LISTING_TEXT_SQL = cleaned_sql(
    f"SELECT reference, date_snapshot, {', '.join(LISTING_TEXT_COLUMNS)} FROM listing_snapshots"
)


def date_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive the remaining warranty and vehicle age, both in days, for every snapshot."""
    snapshots = Warehouse(spark, data_dir)["listing_snapshots"]
    features = row_features.with_day_differences(
        row_features.with_parsed_dates(snapshots)
    )
    return features.select("reference", *features.columns[len(snapshots.columns) :])


DAY_DIFFERENCES_SQL = """
(constructor_warranty_end_date - date_snapshot)::INT AS diff_warranty,
ifnull(date_snapshot - vehicle_first_circulation_date, 365 * (year(date_snapshot) - vehicle_year))::INT
    AS diff_circulation"""

DATE_FEATURES_SQL = f"""
SELECT reference, date_snapshot AS date_snapshot_date,
    constructor_warranty_end_date AS constructor_warranty_end_date_date,
    vehicle_first_circulation_date AS vehicle_first_circulation_date_date, {DAY_DIFFERENCES_SQL}
FROM listing_snapshots"""


def option_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalise each vehicle's option text and flag whether it lists any option."""
    return row_features.with_option_flag(
        Warehouse(spark, data_dir)["vehicles"].select("vehicle_id", "options")
    )


# DuckDB's JSON parser does not support single-quoted strings, so lists containing them are matched with a regex.
QUOTED_STRING_PATTERN = (
    r"""(?:"(?:[^"\\\x00-\x1f]|\\.)*"|''(?:[^''\\\x00-\x1f]|\\.)*'')"""
)

NORMAL_OPTIONS_SQL = "if(options LIKE '[%]', options, '[]') AS options"

HAS_OPTIONS_SQL = rf"""
CASE WHEN options IS NULL OR options NOT LIKE '[%]' THEN false
     WHEN json_valid(options) THEN json_array_length(options) > 0
     ELSE options SIMILAR TO '\[\s*{QUOTED_STRING_PATTERN}\s*(,\s*{QUOTED_STRING_PATTERN}\s*)*\]'
END::INT AS has_options"""

OPTION_FLAGS_SQL = (
    f"SELECT vehicle_id, {NORMAL_OPTIONS_SQL}, {HAS_OPTIONS_SQL} FROM vehicles"
)


def extract_adjectives(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract adjectives and adjective pairs from French and English paint phrases."""
    warehouse = Warehouse(spark, data_dir)
    return list_adjectives(warehouse["paint_phrases"], warehouse["word_tags"])


def _adjectives_sql(phrases_sql: str) -> str:
    return f"""
    WITH texts AS (SELECT *, {_words_sql("phrase")} AS words FROM ({phrases_sql}) WHERE phrase IS NOT NULL),
    split AS (
        SELECT phrase_id, lang, unnest(words) AS written, generate_subscripts(words, 1) AS place
        FROM texts WHERE lang IN ('fr', 'en')),
    tagged AS (
        SELECT split.*, pos_tag FROM split
        LEFT JOIN word_tags ON word_tags.word = lower(written) AND word_tags.lang = split.lang),
    hits AS (
        SELECT phrase_id, place, written AS adjective FROM tagged
        WHERE pos_tag = 'ADJ' OR regexp_matches(written, '({"|".join(ADJECTIVE_ENDINGS)})$')
        UNION
        SELECT a.phrase_id, a.place, concat_ws(' ', a.written, b.written, c.written) FROM tagged a
        JOIN tagged b ON b.phrase_id = a.phrase_id AND b.place = a.place + 1
        JOIN tagged c ON c.phrase_id = a.phrase_id AND c.place = a.place + 2
        WHERE a.pos_tag = 'ADJ' AND b.pos_tag = 'CCONJ' AND c.pos_tag = 'ADJ')
    SELECT phrase_id, (row_number() OVER (PARTITION BY phrase_id ORDER BY place, len(hits.adjective)))::INT AS hit_no,
        ifnull(hits.adjective, split_part(phrase, ' ', 1)) AS adjective
    FROM texts LEFT JOIN hits USING (phrase_id)"""


EXTRACT_ADJECTIVES_SQL = _adjectives_sql("FROM paint_phrases")


def normalise_colour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse free-text paint names into a French base colour and an adjective."""
    warehouse = Warehouse(spark, data_dir)
    return parse_paint_names(
        warehouse["listing_snapshots"], warehouse["word_tags"]
    ).drop("detected_lang")


def paints_sql(listings_sql: str) -> str:
    """Build SQL that extracts the colour and adjective from each distinct paint name in ``listings_sql``."""
    return rf"""
    WITH dictionary AS (
        SELECT unnest([english, french]) AS colour_word, french
        FROM (SELECT unnest({list_sql(FRENCH_COLOURS)}) AS english,
                     unnest({list_sql(FRENCH_COLOURS.values())}) AS french)),
    paints AS (SELECT DISTINCT vehicle_external_color AS paint FROM ({listings_sql})),
    runs AS (
        SELECT paint, unnest(found) AS run, generate_subscripts(found, 1) AS place
        FROM (SELECT paint, regexp_extract_all(paint, '[\pL\pN_]+') AS found FROM paints)),
    matches AS (
        SELECT paint, arg_min(run, place) AS written, arg_min(french, place) AS french
        FROM runs JOIN dictionary ON colour_word = if(paint LIKE '% %', lower(run), paint) GROUP BY ALL),
    parts AS (
        SELECT paint, len(string_split(paint, ' ')) AS tokens, ifnull(french, split_part(paint, ' ', 1)) AS color,
            regexp_replace(replace(paint, ifnull(written, split_part(paint, ' ', 1)), ''),
                           '^[{_SPACE_CLASS}]+|[{_SPACE_CLASS}]+$', '', 'g') AS remainder
        FROM paints LEFT JOIN matches USING (paint)),
    votes AS (
        SELECT paint, lang, count(*) AS known
        FROM (SELECT paint, lower(unnest({_words_sql("remainder")})) AS word FROM parts)
        JOIN (SELECT DISTINCT word, lang FROM word_tags) USING (word) GROUP BY ALL),
    languages AS (
        SELECT paint, first(lang ORDER BY known DESC, lang <> 'fr', lang <> 'en') AS lang FROM votes GROUP BY ALL),
    long_names AS (
        SELECT paint AS phrase_id, remainder AS phrase, ifnull(lang, 'fr') AS lang
        FROM parts LEFT JOIN languages USING (paint) WHERE tokens > 2)
    SELECT paint AS vehicle_external_color, color, if(tokens = 2, remainder, adjective) AS adjectives
    FROM parts LEFT JOIN ({_adjectives_sql("FROM long_names")}) ON phrase_id = paint AND hit_no = 1"""


NORMALISE_COLOUR_SQL = paints_sql("FROM listing_snapshots")


def detect_language(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a language detector on short paint phrases and predict the language of every phrase."""
    phrases = Warehouse(spark, data_dir)["paint_phrases"]
    return (
        _train_and_reload_detector(phrases)
        .detect(phrases, "phrase")
        .select("phrase_id", "held_out", "detected_lang")
    )


def normalise_colour_detected(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse paint names into colour and adjective, using the trained language detector for long names."""
    warehouse = Warehouse(spark, data_dir)
    detector = _train_and_reload_detector(warehouse["paint_phrases"])
    return parse_paint_names(
        warehouse["listing_snapshots"], warehouse["word_tags"], detector.detect
    )


def _train_and_reload_detector(phrases: DataFrame) -> LanguageDetector:
    spark = phrases.sparkSession
    path = scratch_path(spark, "language_detector")
    LanguageDetector.fit(phrases).save(spark, path)
    return LanguageDetector.load(spark, path)
