"""Tables updated incrementally from streams of quotes, scraped company listings and model scores.

No stream uses a watermark, because downloads can arrive days late and must still be processed. A table's final
state is independent of micro-batch boundaries, arrival order and query restarts.
"""
