"""Declared schemas of the platform tables.

Column order matters for the dump format: it is the full column order of each table.
"""

from __future__ import annotations

from pyspark.sql import types as T

_L, _I, _S, _B, _D = T.LongType(), T.IntegerType(), T.StringType(), T.BooleanType(), T.DoubleType()
_TS = T.TimestampNTZType()


def _schema(*cols) -> T.StructType:
    return T.StructType([T.StructField(name, typ, True) for name, typ in cols])


SCHEMAS: dict[str, T.StructType] = {
    "school_class": _schema(("id", _L), ("urn", _S), ("name", _S), ("description", _S)),
    "app_user": _schema(
        ("id", _L), ("username", _S), ("password", _S), ("enabled", _B), ("email_address", _S),
        ("first_name", _S), ("last_name", _S),
    ),
    "class_member": _schema(("user_id", _L), ("class_id", _L), ("user_class_role_id", _I)),
    "campaign": _schema(
        ("id", _L), ("urn", _S), ("name", _S), ("description", _S), ("running_state", _S), ("privacy_state", _S),
        ("creation_timestamp", _TS), ("xml", _S), ("author_usernames", T.ArrayType(_S)),
    ),
    "campaign_class": _schema(("id", _L), ("campaign_id", _L), ("class_id", _L)),
    "survey_response": _schema(
        ("id", _L), ("user_id", _L), ("campaign_id", _L), ("client", _S), ("epoch_millis", _L),
        ("phone_timezone", _S), ("survey_id", _S), ("survey", _S), ("launch_context", _S), ("location_status", _S),
        ("location", _S), ("upload_timestamp", _TS), ("last_modified_timestamp", _TS), ("privacy_state_id", _I),
        ("uuid", _S),
    ),
    "prompt_response": _schema(
        ("id", _L), ("survey_response_id", _L), ("prompt_id", _S), ("prompt_type", _S), ("repeatable_set_id", _S),
        ("repeatable_set_iteration", _I), ("response", _S), ("audit_timestamp", _TS),
    ),
    "url_based_resource": _schema(
        ("id", _L), ("user_id", _L), ("client", _S), ("uuid", _S), ("url", _S), ("audit_timestamp", _TS),
        ("processed", _B),
    ),
    "audit": _schema(
        ("id", _L), ("request_type_id", _I), ("uri", _S), ("client", _S), ("request_id", _S), ("device_id", _S),
        ("response", _S), ("received_millis", _L), ("respond_millis", _L), ("db_timestamp", _TS),
    ),
    "audit_parameter": _schema(("id", _L), ("audit_id", _L), ("param_key", _S), ("param_value", _S)),
    "audit_extra": _schema(("id", _L), ("audit_id", _L), ("extra_key", _S), ("extra_value", _S)),
    "observer_stream_data": _schema(
        ("id", _L), ("user_id", _L), ("observer_stream_link_id", _L), ("uid", _S), ("time", _L), ("time_offset", _L),
        ("time_adjusted", _L), ("time_zone", _S), ("location_timestamp", _S), ("location_latitude", _D),
        ("location_longitude", _D), ("location_accuracy", _D), ("location_provider", _S), ("data", _S),
        ("last_modified_timestamp", _TS),
    ),
    "image_file": _schema(("resource_id", _L), ("content", T.BinaryType())),
    "sync_state": _schema(("username", _S), ("password", _S)),
}

# Columns a valid row must carry, per table (the rest may be null).
REQUIRED = {
    "survey_response": ("id", "user_id", "campaign_id", "epoch_millis", "upload_timestamp"),
}
