-- Source type names with their target and Spark types. <p>, <s> and <n> stand for declared sizes.
SELECT unnest(string_split(names, ',')) AS type_name, target_form, spark_form
FROM (
    VALUES ('tinyint,tinyint unsigned,smallint,year', 'smallint', 'smallint'),
           ('smallint unsigned,mediumint,mediumint unsigned,int', 'integer', 'int'),
           ('int unsigned,bigint,unsigned', 'bigint', 'bigint'),
           ('bigint unsigned', 'numeric', 'decimal(20,0)'),
           ('decimal,dec', 'decimal(<p>,<s>)', 'decimal(<p>,<s>)'),
           ('numeric,fixed', 'numeric', 'decimal(<p>,<s>)'),
           ('float,double,double precision', 'double precision', 'double'),
           ('real', 'real', 'float'),
           ('char', 'char(<n>)', 'string'),
           ('varchar', 'varchar(<n>)', 'string'),
           ('datetime,timestamp', 'timestamp without time zone', 'timestamp_ntz'),
           ('time', 'time without time zone', 'interval hour to second'),
           ('date', 'date', 'date'),
           ('binary,varbinary,tinyblob,blob,mediumblob,longblob', 'bytea', 'binary'),
           ('bit', 'bit varying', 'string'),
           ('boolean,bool', 'boolean', 'boolean')
) AS listed (names, target_form, spark_form)
