"""Constants and SQL predicates for broker replies and quotes."""

# The magic number that identifies our bot's orders, and the broker's return code for success.
BOT_MAGIC_NUMBER = 123456
DONE_RETCODE = 10009

IS_OPENING = "order_kind IN ('BUY', 'SELL')"
IS_CLOSING = "order_kind = 'CLOSE_ALL'"
IS_DONE = f"retcode = {DONE_RETCODE} AND ticket IS NOT NULL"

IS_VALID_TICK = "bid > 0 AND ask >= bid"
