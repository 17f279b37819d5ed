"""Named constants of the order pipeline."""

# The data hold no prices, so revenue uses one flat average price per line.
FLAT_PRICE = 24.99

# Layer label written on every quality row of the cleaning step.
PIPELINE_LAYER = "bronze_to_silver"

# Default name the quality job records as its pipeline.
DEFAULT_PIPELINE_NAME = "order_events_quality"

# Verdicts of a quality run.
STATUS_SUCCESS = "SUCCESS"
STATUS_FAILED = "FAILED"

# The six quality metrics, in the order the quality job writes them.
QUALITY_METRICS = [
    "bronze_record_count",
    "silver_record_count",
    "duplicate_record_count",
    "null_order_id_count",
    "null_user_id_count",
    "null_product_id_count",
]

# Text form of a run time in the quality table.
RUN_TIME_FORMAT = "yyyy-MM-dd HH:mm:ss"

# How many joined events one replay publishes unless told otherwise.
DEFAULT_REPLAY_LIMIT = 100_000

# Processing-time trigger of the bronze ingestion stream.
BRONZE_TRIGGER = "10 seconds"

# Folders of order ids in a silver table that is kept up to date in place.
SILVER_BUCKETS = 16
