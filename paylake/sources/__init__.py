"""Sources and sinks: the input tables, the CSV landing zone and the lakehouse catalog."""

from paylake.sources.catalog import Lakehouse
from paylake.sources.landing import landed_bronze, read_landing, write_landing
from paylake.sources.tables import read_input

__all__ = ["Lakehouse", "landed_bronze", "read_landing", "write_landing", "read_input"]
