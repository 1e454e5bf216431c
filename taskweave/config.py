"""Settings shared by every job.

All clocks, hard-coded names and thresholds of the warehouse live here so that a
job never reads the wall clock or a literal buried in its code. The defaults
describe the extract the tables were taken from: it was taken 2024-06-30 23:00
UTC, which is 2024-07-01 06:00 in the owner's local time (UTC + 7 hours).
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass, field


@dataclass(frozen=True)
class Settings:
    # Local wall time at which reports are evaluated; "today" is its date.
    as_of: dt.datetime = dt.datetime(2024, 7, 1, 6, 0)
    # Time of the snapshot run (UTC, as the history tables store it).
    run_ts: dt.datetime = dt.datetime(2024, 6, 30, 23, 0)
    # Hours added to UTC text to obtain local wall time.
    offset_hours: int = 7
    # Look-ahead window: yesterday through today + lookahead_days.
    lookahead_days: int = 90
    # Late completions within this many days are picked up by incremental loads.
    late_completion_days: int = 7
    # The inbox is a list that no list row describes.
    inbox_id: str = "inbox7700412"
    inbox_name: str = "Inbox"
    # List that holds one task per goal.
    goal_list_id: str = "64a0f00c00000000000000c0"
    # Note whose lines are the open loops.
    open_loops_note_id: str = "64a0f00d00000000000000bb"
    # Folders and lists whose tasks are parked, not worked on.
    parked_folders: tuple[str, ...] = ("🗄 archive", "someday/maybe", "reference")
    parked_lists: tuple[str, ...] = ("tickler note", "read later")
    # Lists of this name (as a substring) never hold scheduled work.
    tickler_list_marker: str = "tickler note"
    work_folder: str = "💼 work"
    # Deep link to a task in the web application.
    link_prefix: str = "https://tasks.example/webapp/#p/"
    # Search weights per posting class.
    search_weights: tuple[tuple[str, float], ...] = (("A", 1.0), ("B", 0.4), ("C", 0.2))
    default_page_size: int = 20
    # Buckets used to salt joins whose keys may be hot (one series can hold a
    # third of all rows).
    salt_buckets: int = 16
    # Blocks for ordered scans inside a series; 0 means spark.sql.shuffle.partitions.
    scan_blocks: int = 0
    # Blocks of tasks that answer search requests; one block has to fit into a task's memory.
    search_blocks: int = 64
    # Fixed list of words that the English search configuration drops.
    stop_words: tuple[str, ...] = field(
        default=(
            "a", "an", "and", "are", "as", "at", "be", "by", "for", "from",
            "in", "is", "it", "of", "on", "or", "the", "to", "with",
        )
    )

    @property
    def today(self) -> dt.date:
        return self.as_of.date()

    @property
    def lookahead_start(self) -> dt.date:
        return self.today - dt.timedelta(days=1)

    @property
    def lookahead_end(self) -> dt.date:
        return self.today + dt.timedelta(days=self.lookahead_days)


DEFAULT = Settings()
