SELECT target, envelope_id, fields.* FROM ${judged_envelope_records} WHERE reason IS NULL
