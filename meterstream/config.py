"""Defaults of the usage and text jobs. Every one is also a function argument."""

# Payload bytes per billable block.
BLOCK_BYTES = 512
# Length of a report period, in milliseconds (3 seconds).
PERIOD_MS = 3000
# Period length of hourly backfill reports, in milliseconds.
HOUR_MS = 3_600_000
# Product id stamped on every period report.
PRODUCT_ID = 1102
# Grace of the per-period merge stage: ten periods, in milliseconds.
MERGE_GRACE_MS = 30_000
# Separator between organisation and project in a record key.
KEY_SEPARATOR = "__"

# Type tags written in the "_t" field of tagged JSON messages.
TAG_REPORT = "report"
TAG_REPORT_DTO = "reportDTO"
TAG_INSTANCE_DTO = "instanceDTO"

# Topic names of the usage job and of the text jobs.
USAGE_INPUT_TOPIC = "usage-input"
REPORT_OUTPUT_TOPIC = "usage-reports"
TEXT_INPUT_TOPIC = "text-input"
PIPE_OUTPUT_TOPIC = "text-copy"
LINE_SPLIT_OUTPUT_TOPIC = "text-words"
WORD_COUNT_OUTPUT_TOPIC = "text-word-counts"

# Table names of a folder of topic exports: <folder>/<name>.parquet.
USAGE_FRAMES = "usage_frames"
REPORT_FRAMES = "report_frames"
TEXT_FRAMES = "text_frames"
USAGE_RECORDS = "usage_records"
