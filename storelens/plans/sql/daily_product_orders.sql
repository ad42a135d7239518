SELECT * FROM dpo
