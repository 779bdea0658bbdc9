"""Typing landed JSON lines: fitting values, rescued fields and unparsable lines."""

import json

from strata.entities import ORDERS, PRODUCT_FIXED_SCHEMA
from strata.functions.json_typing import type_records

# Order lines made up for the test, with misfits of every kind.
LINES = [
    '{"id":0,"order_id":"o0","customer_id":0,"product_id":0,"quantity":2,"price":19.99,"order_status":"Completed","timestamp":"2024-01-31T23:59:59.999Z"}',
    '{"id":5,"order_id":"o5","customer_id":0,"product_id":0,"quantity":1,"price":"n/a","order_status":"Completed","timestamp":"2024-02-01T00:00:00Z"}',
    '{"id":6,"order_id":"o6","customer_id":0,"product_id":0,"quantity":3,"price":7.5,"order_status":"Completed","timestamp":"2024-02-01T00:00:00Z","coupon":"X"}',
    '{"id":7,"quantity":"3","price":null,"timestamp":"2024-02-01T02:00:00+02:00","Id":1}',
    '{"id":99999999999999999999,"quantity":3000000000,"timestamp":"2024-02-01"}',
    '{"id":8,"order_id":"o8"',
    '[1, 2]',
]


def typed(spark, lines, schema):
    df = spark.createDataFrame([(i, s) for i, s in enumerate(lines)], "n INT, body STRING")
    return {r.n: r for r in type_records(df, "body", schema, keep=("n",)).collect()}


def test_fitting_values_are_typed(spark):
    t = typed(spark, LINES, ORDERS.record_schema)
    assert t[0].id == 0 and t[0].price == 19.99 and t[0].quantity == 2
    assert t[0]._rescued_data is None and t[0]["__is_object"]
    assert str(t[0].timestamp) == "2024-01-31 23:59:59.999000"


def test_misfits_and_unknown_fields_are_rescued(spark):
    t = typed(spark, LINES, ORDERS.record_schema)
    assert t[1].price is None and json.loads(t[1]._rescued_data) == {"price": "n/a"}
    assert json.loads(t[2]._rescued_data) == {"coupon": "X"}
    # JSON null fits; a quantity written as text does not; field names are case-sensitive.
    assert t[3].price is None and t[3].quantity is None
    assert json.loads(t[3]._rescued_data) == {"quantity": "3", "Id": 1}
    assert str(t[3].timestamp) == "2024-02-01 00:00:00"


def test_out_of_range_and_non_iso_values(spark):
    t = typed(spark, LINES, ORDERS.record_schema)
    assert t[4].id is None and t[4].quantity is None and t[4].timestamp is None
    assert json.loads(t[4]._rescued_data) == {"id": 99999999999999999999, "quantity": 3000000000,
                                             "timestamp": "2024-02-01"}


def test_unparsable_lines_keep_their_text(spark):
    t = typed(spark, LINES, ORDERS.record_schema)
    for n in (5, 6):
        assert t[n]._rescued_data == LINES[n] and not t[n]["__is_object"]
        assert t[n].id is None and t[n].order_id is None


def test_fixed_schema_rescues_ids_outside_32_bits(spark):
    # A product line made up for the test, with an id beyond the 32-bit range.
    t = typed(spark, ['{"id":18000000001,"product_id":7,"brand":"Acme","price":1}'], PRODUCT_FIXED_SCHEMA)
    assert t[0].id is None and t[0].product_id == 7 and t[0].price == 1.0
    assert json.loads(t[0]._rescued_data) == {"id": 18000000001}


def test_text_after_the_object_keeps_the_whole_line(spark):
    # Corrupted order lines made up for the test: text, brackets or a second record after the first.
    lines = ['{"id":5}{"id":6}', '{"id":5} x', '{"id":5}] x', '{"id":5}] {}', '{"id":5}} {}', '{"id":5},{"id":6}',
             '[{"id":5}]', '{"id":5},']
    whole = [' {"id":5} ', '{"id":5,"tags":["]",{"a":1}]}']
    t = typed(spark, lines + whole, ORDERS.record_schema)
    for n, line in enumerate(lines):
        assert t[n].id is None and t[n]._rescued_data == line, line
    assert [t[len(lines) + n].id for n in range(2)] == [5, 5]
