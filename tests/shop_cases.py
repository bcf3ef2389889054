"""Synthetic shop data with few users and items to force key collisions, and carts built one request at a time."""

import json
import random
from datetime import datetime, timezone
from tallymill.jobs.shop import REQUEST_SCHEMA
from tests.helpers import write_table

START = datetime(2016, 11, 7, tzinfo=timezone.utc)
