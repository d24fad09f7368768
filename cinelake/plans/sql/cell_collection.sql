-- The name in a collection cell.
CASE WHEN regexp_full_match($input, {{record_pattern}}) THEN {{record_name:$input}} END
