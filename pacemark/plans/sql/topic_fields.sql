SELECT *
FROM (VALUES
    ('entities', 'entityId', 'text', false), ('entities', 'entityType', 'text', false),
    ('entities', 'gender', 'text', false), ('entities', 'dateOfBirth', 'date', false),
    ('policies', 'policyId', 'text', false), ('policies', 'effectiveFrom', 'date', false),
    ('policies', 'effectiveTo', 'date', false), ('policies', 'principal', 'text', false),
    ('policies', 'people', 'texts', true),
    ('steps', 'entityId', 'text', false), ('steps', 'dateOfRecording', 'time', true),
    ('steps', 'stepsCount', 'int', true),
    ('steps-points', 'stepsFrom', 'int', true), ('steps-points', 'stepsTo', 'int', true),
    ('steps-points', 'points', 'int', true)
) fields (topic, field, form, required)
