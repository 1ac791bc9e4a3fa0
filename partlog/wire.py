"""Fixed texts and limits of the message service, which jobs must reproduce exactly.

The producer's generated messages, its HTTP error texts and request limit, and
the consumer's log message for each valid record.
"""

# Generated messages: payload is this prefix followed by the sequence number; source is fixed.
PAYLOAD_PREFIX = "message payload "
SOURCE = "producer"

# POST /produce: the accepted range of "count" and the two 400 error texts.
MIN_COUNT = 1
MAX_COUNT = 1_000_000
INVALID_BODY = "invalid request body"
COUNT_OUT_OF_RANGE = "count must be between 1 and 1000000"

# The consumer's log message per valid record; fields are separated by single spaces.
RECEIPT_PREFIX = "message received: "
RECEIPT_FIELDS = ("id", "seq", "partition", "offset", "latency")
