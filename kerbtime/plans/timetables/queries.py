"""Timetable archive queries over a directory of input tables."""

from pyspark.sql import DataFrame, SparkSession
from kerbtime.sources.dataset import Dataset
from kerbtime.sources.warehouse import Warehouse
