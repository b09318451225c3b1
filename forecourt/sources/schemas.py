"""Schema definitions and validation for the input tables."""

from pyspark.sql.types import (
    BooleanType,
    DataType,
    DateType,
    DecimalType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

TEXT = StringType()
FLAG = BooleanType()
INT = IntegerType()
BIGINT = LongType()
DOUBLE = DoubleType()
MONEY = DecimalType(18, 2)
DATE = DateType()


def build_schema(**columns: DataType) -> StructType:
    """Build a schema of nullable columns in the given order."""
    return StructType(
        [StructField(name, data_type) for name, data_type in columns.items()]
    )


# The load date as zero-padded strings. These are the partition columns of large tables.
LOAD_DAY = build_schema(year=TEXT, month=TEXT, day=TEXT)

# Listing attributes as of one snapshot date.
LISTING = build_schema(
    reference=TEXT,
    date_snapshot=DATE,
    first_online_date=DATE,
    vehicle_id=BIGINT,
    owner_correlation_id=TEXT,
    initial_price=MONEY,
    vehicle_gearbox=TEXT,
    vehicle_co2=DOUBLE,
    vehicle_make=TEXT,
    vehicle_external_color=TEXT,
    vehicle_energy=TEXT,
    vehicle_first_hand=FLAG,
    price=MONEY,
    vehicle_year=INT,
    zip_code=TEXT,
    vehicle_model=TEXT,
    pictures_data_count_valid_photosphere=INT,
    pictures_data_count_valid=INT,
    autoviza_display=FLAG,
    vehicle_doors=INT,
    vehicle_commercial_name=TEXT,
    vehicle_internal_color=TEXT,
    vehicle_power_din=INT,
    vehicle_version=TEXT,
    vehicle_category=TEXT,
    vehicle_rated_horse_power=INT,
    vehicle_cubic=INT,
    manufacturer_warranty_duration=INT,
    vehicle_trunk_volume=DOUBLE,
    pictures_data_count_valid360_exterieur=INT,
    vehicle_length=DOUBLE,
    vehicle_height=DOUBLE,
    vehicle_weight=DOUBLE,
    good_deal_badge=TEXT,
    mileage_badge=TEXT,
    vehicle_brut_quotation=MONEY,
    good_deal_rate=DOUBLE,
    vehicle_refined_quotation=MONEY,
    vehicle_mileage=INT,
    vehicle_average_mileage=DOUBLE,
    vehicle_seats=INT,
    vehicle_pollution_norm=TEXT,
    vehicle_crit_air=TEXT,
    vehicle_owners=INT,
    pictures_data_count=INT,
    vehicle_reliability_index=DOUBLE,
    customer_type=TEXT,
    mileage_badge_value=DOUBLE,
    good_deal_badge_value=DOUBLE,
    network_warranty_duration=INT,
    constructor_warranty_end_date=DATE,
    vehicle_condition=TEXT,
    vehicle_motorization=TEXT,
    vehicle_trim_level=TEXT,
)

LISTING_SNAPSHOTS = StructType(
    [
        *LISTING,
        *build_schema(vehicle_first_circulation_date=DATE, f_status_online=FLAG),
        *LOAD_DAY,
    ]
)

EVENT_COUNTERS = StructType(
    [
        *build_schema(
            classified_ref=TEXT,
            date_snapshot=DATE,
            nb_occurence_total=BIGINT,
            event_type=TEXT,
            event_page=TEXT,
            event_source=TEXT,
            completion_quality=TEXT,
        ),
        *LOAD_DAY,
    ]
)

VEHICLES = build_schema(
    vehicle_id=BIGINT, nb_options=INT, options=TEXT, total_options_price=MONEY
)

CATALOGUE = StructType(
    [
        *LOAD_DAY,
        *build_schema(
            v_label=TEXT,
            v_version_id=BIGINT,
            v_specs_price=DOUBLE,
            r_model=TEXT,
            r_make=TEXT,
            r_commercial_model=TEXT,
            v_start_date=DATE,
            v_end_date=DATE,
        ),
    ]
)

CONTRACTS = build_schema(
    ccl_numero=TEXT,
    ccl_type_de_bien=TEXT,
    pk_produit_id=BIGINT,
    commande_date_de_debut=DATE,
    commande_date_de_fin=DATE,
    commande_site_label=TEXT,
    commande_motif_de_fermeture=TEXT,
    commande_volume_forfait=INT,
    commande_quantity=INT,
    commande_prix_total=MONEY,
)

PRODUCTS = build_schema(
    pk_produit_id=BIGINT,
    produit_nom=TEXT,
    produit_type_vitrine=TEXT,
    product_famille_de_produit=TEXT,
)

# Feature columns shared by the training examples and the scoring files.
LISTING_FEATURES = build_schema(
    vehicle_make=TEXT,
    vehicle_model=TEXT,
    vehicle_energy=TEXT,
    customer_type=TEXT,
    price=MONEY,
    good_deal_rate=DOUBLE,
    vehicle_mileage=INT,
    vehicle_year=INT,
    vehicle_power_din=INT,
    pictures_data_count_valid=INT,
)

TRAINING_EXAMPLES = StructType(
    [
        *build_schema(example_id=BIGINT, date_snapshot=DATE),
        *LISTING_FEATURES,
        *build_schema(nb_ic=BIGINT, target=INT),
    ]
)

SCORING_LINES = build_schema(
    line_id=BIGINT, file_name=TEXT, line_no=INT, line_text=TEXT
)

# The fields of one line in a scoring file.
SCORING_FIELDS = StructType(
    [
        *build_schema(
            reference=TEXT, date_snapshot=DATE, zip_code=TEXT, vehicle_version=TEXT
        ),
        *LISTING_FEATURES,
    ]
)

PREDICTION_ITEMS = build_schema(
    put_id=BIGINT,
    reference=TEXT,
    put_at=TimestampNTZType(),
    model_name=TEXT,
    item_value=TEXT,
)

PAINT_PHRASES = build_schema(phrase_id=BIGINT, phrase=TEXT, lang=TEXT, held_out=FLAG)

WORD_TAGS = build_schema(word=TEXT, lang=TEXT, pos_tag=TEXT)

TABLES = {
    "listing_snapshots": LISTING_SNAPSHOTS,
    "event_counters": EVENT_COUNTERS,
    "vehicles": VEHICLES,
    "catalogue": CATALOGUE,
    "contracts": CONTRACTS,
    "products": PRODUCTS,
    "training_examples": TRAINING_EXAMPLES,
    "scoring_lines": SCORING_LINES,
    "prediction_items": PREDICTION_ITEMS,
    "paint_phrases": PAINT_PHRASES,
    "word_tags": WORD_TAGS,
}


class SchemaMismatchError(ValueError):
    """Raised when an expected column is missing from a table or has the wrong type."""


def check_schema(table: str, actual: StructType, expected: StructType) -> None:
    """Raise unless ``actual`` has every expected column with the expected type. Extra columns are allowed."""
    actual_types = {
        field.name.lower(): field.dataType.simpleString() for field in actual
    }
    mismatches = [
        f"{field.name} should be {field.dataType.simpleString()} but is {actual_types.get(field.name, 'missing')}"
        for field in expected
        if actual_types.get(field.name) != field.dataType.simpleString()
    ]
    if mismatches:
        raise SchemaMismatchError(f"{table}: {'; '.join(mismatches)}")
