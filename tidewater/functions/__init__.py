"""Column expressions used by the jobs: all JVM-side built-ins."""

from tidewater.functions.text import register_upper, split_words, words_of_lines
from tidewater.functions.time import epoch_seconds_to_ts, epoch_millis_to_ts, local_time_text, hour_window

__all__ = [
    "split_words", "words_of_lines", "register_upper",
    "epoch_seconds_to_ts", "epoch_millis_to_ts", "local_time_text", "hour_window",
]
