"""Member block: registration channel, registration date and tenure."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame

from churnkit import sqlref as sq
from churnkit.functions.dates import parse_yyyymmdd, tenure_months

# Tenure is measured up to the end of the feature window.
DEFAULT_AS_OF = dt.date(2017, 4, 30)


def member_block(keys: DataFrame, members: DataFrame, as_of: dt.date | Column = DEFAULT_AS_OF) -> DataFrame:
    """Attach the member attributes to every row of ``keys`` by exact msno.

    ``keys`` is the population (labelled users, or users to score); a user
    without a members row gets NULL in all three columns.  city, bd and gender
    are not carried.  Dates are parsed after the join, so only the population's
    members are checked.
    """
    joined = keys.join(members.select("msno", "registered_via", "registration_init_time"),
                       "msno", "left")
    reg = parse_yyyymmdd("registration_init_time", strict=True, name="registration_init_time")
    return (joined.withColumn("registration_init_time", reg)
            .withColumn("time_since_registration", tenure_months("registration_init_time", as_of)))


# The same result in SQL over churn_labels and members.
MEMBER_BLOCK_SQL = f"""
SELECT l.msno, l.is_churn, m.registered_via,
       {sq.ymd('m.registration_init_time')} AS registration_init_time,
       round(CAST(DATE '2017-04-30' - {sq.ymd('m.registration_init_time')} AS DOUBLE) / 30.0, 2)
           AS time_since_registration
FROM churn_labels l LEFT JOIN members m ON l.msno = m.msno
"""
