-- The regular expression of a flat literal record.
replace(
    '\{ *(STRING *: *(STRING|None|True|False|[-+.0-9eE]+) *,? *)*\}',
    'STRING',
    $$('([^'\\\n]|\\.)*'|"([^"\\\n]|\\.)*")$$
)
