SELECT * FROM (
  VALUES ('CompraManha', 'double'), ('VendaManha', 'double'), ('PUCompraManha', 'double'),
         ('PUVendaManha', 'double'), ('PUBaseManha', 'double'), ('Data_Vencimento', 'bigint'),
         ('Data_Base', 'bigint'), ('Tipo', 'string'), ('dt_update', 'bigint')
) fields(field_name, declared)
