WITH cols(pos, name) AS (VALUES (1, 'ARVX_Close'), (2, 'ARVX_High'), (3, 'ARVX_Low'), (4, 'ARVX_Open'), (5, 'ARVX_Volume'), (6, 'BLTN_Close'), (7, 'BLTN_High'), (8, 'BLTN_Low'), (9, 'BLTN_Open'), (10, 'BLTN_Volume'), (11, 'CQRA_Close'), (12, 'CQRA_High'), (13, 'CQRA_Low'), (14, 'CQRA_Open'), (15, 'CQRA_Volume'), (16, 'DVNT_Close'), (17, 'DVNT_High'), (18, 'DVNT_Low'), (19, 'DVNT_Open'), (20, 'DVNT_Volume'), (21, 'EKOS_Close'), (22, 'EKOS_High'), (23, 'EKOS_Low'), (24, 'EKOS_Open'), (25, 'EKOS_Volume'), (26, 'FYRA_Close'), (27, 'FYRA_High'), (28, 'FYRA_Low'), (29, 'FYRA_Open'), (30, 'FYRA_Volume'), (31, 'GLMR_Close'), (32, 'GLMR_High'), (33, 'GLMR_Low'), (34, 'GLMR_Open'), (35, 'GLMR_Volume'), (36, 'HXLT_Close'), (37, 'HXLT_High'), (38, 'HXLT_Low'), (39, 'HXLT_Open'), (40, 'HXLT_Volume'), (41, 'JNVA_Close'), (42, 'JNVA_High'), (43, 'JNVA_Low'), (44, 'JNVA_Open'), (45, 'JNVA_Volume'), (46, 'BMX_Close'), (47, 'BMX_High'), (48, 'BMX_Low'), (49, 'BMX_Open'), (50, 'BMX_Volume'), (51, 'TKC_Close'), (52, 'TKC_High'), (53, 'TKC_Low'), (54, 'TKC_Open'), (55, 'TKC_Volume'), (56, 'IND30_Close'), (57, 'IND30_High'), (58, 'IND30_Low'), (59, 'IND30_Open'), (60, 'IND30_Volume'), (61, 'R10Y_Close'), (62, 'R10Y_High'), (63, 'R10Y_Low'), (64, 'R10Y_Open'), (65, 'R10Y_Volume'), (66, 'AUM_Close'), (67, 'AUM_High'), (68, 'AUM_Low'), (69, 'AUM_Open'), (70, 'AUM_Volume'), (71, 'CRD_Close'), (72, 'CRD_High'), (73, 'CRD_Low'), (74, 'CRD_Open'), (75, 'CRD_Volume')),
targets AS (SELECT name AS target, pos AS tpos FROM cols WHERE name LIKE '%\_Close' ESCAPE '\' AND pos <= 45)
SELECT t.target, CAST(row_number() OVER (PARTITION BY t.target ORDER BY c.pos) AS INTEGER) AS ordinal, c.name AS feature
FROM targets t JOIN cols c ON c.name <> t.target AND c.name <> 'R10Y_Volume'
