-- The CRC-32 of the id's digits, a bit at a time, modulo 5. 3988292384 is the reversed CRC-32 polynomial.
SELECT doc_id,
       xor(list_reduce(
           [4294967295] || [ascii(digits[n // 8 + 1])::BIGINT >> (n % 8) FOR n IN range(8 * length(digits))],
           lambda crc, bit: xor(crc >> 1, (xor(crc, bit) & 1) * 3988292384)
       ), 4294967295) % 5 AS fold
FROM (SELECT doc_id, doc_id::VARCHAR AS digits FROM documents)
