"""SQL access to record extraction: `extract_records` as a table function.

    SELECT p.page_id, r.ordinal, r.fields['text'] AS text
    FROM pages p,
         LATERAL extract_records(p.html, 'nav li a', '[["text", null, "spaced", false]]') r

Fields are given as JSON: a list of [name, selector or null, mode, all_matches]; mode is
"spaced", "tight", "outer" or "attr:<name>". Each record comes back as its 1-based
ordinal within the page and a map from field name to value; a multi-valued field's
value is a JSON array. DataFrame code should prefer `extract.extract_records`, which
moves whole Arrow batches through one Python call.
"""

from __future__ import annotations

import json
import sys

from pyspark import cloudpickle
from pyspark.sql import SparkSession
from pyspark.sql.functions import udtf

from talentlake.functions import markup

SQL_NAME = "extract_records"


class ExtractRecords:
    def eval(self, html, record_selector, fields_json):
        if html is None or record_selector is None:
            return
        fields = [tuple(f) for f in json.loads(fields_json or "[]")]
        compiled = markup.compile_spec({"record": record_selector, "fields": fields})
        for i, rec in enumerate(markup.extract(html, compiled), 1):
            values = {k: (json.dumps(v, ensure_ascii=False) if isinstance(v, list) else v)
                      for k, v in rec.items()}
            yield i, values


def register_sql_functions(spark: SparkSession) -> None:
    """Register the table functions of this module in the session."""
    cloudpickle.register_pickle_by_value(markup)
    cloudpickle.register_pickle_by_value(sys.modules[__name__])
    fn = udtf(ExtractRecords, returnType="ordinal int, fields map<string, string>")
    spark.udtf.register(SQL_NAME, fn)
