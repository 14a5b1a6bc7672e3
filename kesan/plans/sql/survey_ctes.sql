-- Reference SQL (DuckDB) for the survey chain, as common table expressions
-- over the input tables: eligible sheets, current rows, header layouts,
-- harmonised responses, clean rows and the warehouse models. Query files
-- start with "WITH" followed by this text and add their own final SELECT.
sheets AS (
  SELECT file_id AS sheet_id,
         regexp_replace(replace(replace(replace(name, 'Feedback ', ''), '(Jawaban)', ''), '(Responses)', ''),
                        '^\s+|\s+$', '', 'g') AS event_title
  FROM sheet_listing
  WHERE mime_type = 'application/vnd.google-apps.spreadsheet'
    AND NOT contains(lower(name), 'output')
    AND NOT coalesce(owners[1].me, false)
),
sheet_names AS (
  SELECT sheet_id, event_title,
         array_to_string(list_transform(regexp_extract_all(event_title, '(\p{L}+|\P{L}+)'),
                                        lambda x: upper(x[1]) || lower(x[2:])), '') AS event
  FROM sheets
),
latest AS (
  SELECT sheet_id, max(fetched_at) AS fetched_at FROM sheet_rows GROUP BY sheet_id
),
snapshot AS (
  SELECT DISTINCT r.sheet_id, r.row_pos, r.cells
  FROM sheet_rows r JOIN latest l ON r.sheet_id = l.sheet_id AND r.fetched_at = l.fetched_at
  WHERE r.sheet_id IN (SELECT sheet_id FROM sheets)
),
kept AS (
  SELECT c.sheet_id, c.col_pos, c.header, a.field
  FROM sheet_columns c LEFT JOIN header_aliases a ON c.header = a.alias
  WHERE c.sheet_id IN (SELECT sheet_id FROM sheets)
    AND c.header <> ''
    AND NOT (contains(c.header, 'Follow') OR contains(c.header, 'follow') OR contains(c.header, 'Merge')
             OR contains(c.header, 'merge') OR contains(c.header, 'no') OR contains(c.header, 'Presensi')
             OR contains(c.header, 'presensi'))
),
resolved AS (
  SELECT * FROM kept
  QUALIFY field IS NULL OR col_pos = max(col_pos) OVER (PARTITION BY sheet_id, field)
),
extra_cols AS (
  SELECT sheet_id, col_pos,
         CASE WHEN rn = 1 THEN base ELSE base || '_' || rn END AS name
  FROM (
    SELECT sheet_id, col_pos, base,
           row_number() OVER (PARTITION BY sheet_id, base ORDER BY col_pos) AS rn
    FROM (
      SELECT sheet_id, col_pos,
             replace(lower(regexp_replace(header, '[^A-Za-z0-9\s]', '', 'g')), ' ', '_') AS base
      FROM resolved
      WHERE field IS NULL AND NOT contains(header, 'Pemaparan materi oleh')
    )
  )
),
layouts AS (
  SELECT s.sheet_id,
    max(r.col_pos) FILTER (WHERE r.field = 'Timestamp') AS p_ts,
    max(r.col_pos) FILTER (WHERE r.field = 'Nama Lengkap') AS p_nama,
    max(r.col_pos) FILTER (WHERE r.field = 'Email') AS p_email,
    max(r.col_pos) FILTER (WHERE r.field = 'NPM') AS p_npm,
    max(r.col_pos) FILTER (WHERE r.field = 'Instansi') AS p_instansi,
    max(r.col_pos) FILTER (WHERE r.field = 'Program Studi') AS p_prodi,
    max(r.col_pos) FILTER (WHERE r.field = 'Pekerjaan') AS p_kerja,
    max(r.col_pos) FILTER (WHERE r.field = 'Nama Karya') AS p_karya,
    max(r.col_pos) FILTER (WHERE r.field = 'Kritik dan Saran') AS p_kritik,
    max(r.col_pos) FILTER (WHERE r.field = 'Keikutsertaan Lanjutan') AS p_ikut,
    max(r.col_pos) FILTER (WHERE r.field = 'Kepuasan terhadap Pemateri') AS p_pemateri,
    max(r.col_pos) FILTER (WHERE r.field = 'Kepuasan terhadap Manajemen') AS p_manajemen,
    max(r.col_pos) FILTER (WHERE r.field = 'Kepuasan terhadap Keseluruhan Acara') AS p_acara,
    max(r.col_pos) FILTER (WHERE r.field = 'Tingkat Kemenarikan Topik') AS p_topik,
    max(r.col_pos) FILTER (WHERE r.field = 'Kepuasan terhadap Durasi') AS p_durasi,
    max(r.col_pos) FILTER (WHERE r.field = 'Performa MC') AS p_mc,
    max(r.col_pos) FILTER (WHERE r.field = 'Performa Moderator') AS p_moderator,
    coalesce(list(r.col_pos ORDER BY r.col_pos)
             FILTER (WHERE r.field IS NULL AND contains(r.header, 'Pemaparan materi oleh')), []) AS speakers
  FROM (SELECT DISTINCT sheet_id FROM sheet_columns WHERE sheet_id IN (SELECT sheet_id FROM sheets)) s
  LEFT JOIN resolved r ON r.sheet_id = s.sheet_id
  GROUP BY s.sheet_id
),
extras_per_sheet AS (
  SELECT sheet_id, list({'pos': col_pos, 'name': name} ORDER BY col_pos) AS extras
  FROM extra_cols GROUP BY sheet_id
),
rows_cells AS (
  SELECT n.event, s.sheet_id AS source_id, s.row_pos, s.cells, l.*, coalesce(e.extras, []) AS extras
  FROM snapshot s
  JOIN layouts l ON l.sheet_id = s.sheet_id
  JOIN sheet_names n ON n.sheet_id = s.sheet_id
  LEFT JOIN extras_per_sheet e ON e.sheet_id = s.sheet_id
  WHERE NOT coalesce(list_bool_and(list_transform(s.cells, lambda x: x IS NULL OR x = '')), true)
),
harmonised_text AS (
  SELECT event, source_id, row_pos, cells, speakers, extras,
    CASE WHEN p_ts IS NULL THEN NULL WHEN p_ts < len(cells) THEN cells[p_ts + 1] ELSE '' END AS ts_text,
    CASE WHEN p_nama IS NULL THEN 'NA' WHEN p_nama < len(cells) THEN cells[p_nama + 1] ELSE '' END AS nama_lengkap,
    CASE WHEN p_email IS NULL THEN 'NA' WHEN p_email < len(cells) THEN cells[p_email + 1] ELSE '' END AS email,
    CASE WHEN p_npm IS NULL THEN 'NA' WHEN p_npm < len(cells) THEN cells[p_npm + 1] ELSE '' END AS npm,
    CASE WHEN p_instansi IS NULL THEN 'NA' WHEN p_instansi < len(cells) THEN cells[p_instansi + 1] ELSE '' END AS instansi,
    CASE WHEN p_prodi IS NULL THEN 'NA' WHEN p_prodi < len(cells) THEN cells[p_prodi + 1] ELSE '' END AS program_studi,
    CASE WHEN p_kerja IS NULL THEN 'NA' WHEN p_kerja < len(cells) THEN cells[p_kerja + 1] ELSE '' END AS pekerjaan,
    CASE WHEN p_karya IS NULL THEN 'NA' WHEN p_karya < len(cells) THEN cells[p_karya + 1] ELSE '' END AS nama_karya,
    CASE WHEN p_kritik IS NULL THEN 'NA' WHEN p_kritik < len(cells) THEN cells[p_kritik + 1] ELSE '' END AS kritik_dan_saran,
    CASE WHEN p_ikut IS NULL THEN 'NA' WHEN p_ikut < len(cells) THEN cells[p_ikut + 1] ELSE '' END AS keikutsertaan_lanjutan,
    CASE WHEN p_pemateri IS NULL THEN NULL WHEN p_pemateri < len(cells) THEN cells[p_pemateri + 1] ELSE '' END AS r_pemateri,
    CASE WHEN p_manajemen IS NULL THEN NULL WHEN p_manajemen < len(cells) THEN cells[p_manajemen + 1] ELSE '' END AS r_manajemen,
    CASE WHEN p_acara IS NULL THEN NULL WHEN p_acara < len(cells) THEN cells[p_acara + 1] ELSE '' END AS r_acara,
    CASE WHEN p_topik IS NULL THEN NULL WHEN p_topik < len(cells) THEN cells[p_topik + 1] ELSE '' END AS r_topik,
    CASE WHEN p_durasi IS NULL THEN NULL WHEN p_durasi < len(cells) THEN cells[p_durasi + 1] ELSE '' END AS r_durasi,
    CASE WHEN p_mc IS NULL THEN NULL WHEN p_mc < len(cells) THEN cells[p_mc + 1] ELSE '' END AS r_mc,
    CASE WHEN p_moderator IS NULL THEN NULL WHEN p_moderator < len(cells) THEN cells[p_moderator + 1] ELSE '' END AS r_moderator,
    list_filter(list_transform(speakers, lambda p: CASE
        WHEN regexp_full_match(trim(CASE WHEN p < len(cells) THEN cells[p + 1] ELSE '' END), '[0-9]+')
        THEN TRY_CAST(trim(CASE WHEN p < len(cells) THEN cells[p + 1] ELSE '' END) AS BIGINT) END),
      lambda x: x IS NOT NULL) AS speaker_vals
  FROM rows_cells
),
harmonised AS (
  SELECT source_id, row_pos, event,
    CASE
      WHEN regexp_full_match(trim(ts_text), '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4} [0-9]{1,2}:[0-9]{2}:[0-9]{2}')
        AND CAST(regexp_extract(trim(ts_text), ':([0-9]{2})$', 1) AS INT) < 60
      THEN try_strptime(
        regexp_extract(trim(ts_text), '^[0-9]{1,2}/[0-9]{1,2}/([0-9]{4})', 1) || '-' ||
        lpad(regexp_extract(trim(ts_text), '^([0-9]{1,2})/', 1), 2, '0') || '-' ||
        lpad(regexp_extract(trim(ts_text), '^[0-9]{1,2}/([0-9]{1,2})/', 1), 2, '0') || ' ' ||
        lpad(regexp_extract(trim(ts_text), ' ([0-9]{1,2}):', 1), 2, '0') ||
        regexp_extract(trim(ts_text), '(:[0-9]{2}:[0-9]{2})$', 1), '%Y-%m-%d %H:%M:%S')
      WHEN regexp_full_match(trim(ts_text), '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}')
        AND CAST(regexp_extract(trim(ts_text), ':([0-9]{2})$', 1) AS INT) < 60
      THEN try_strptime(trim(ts_text), '%Y-%m-%d %H:%M:%S')
    END AS timestamp,
    nama_lengkap, email, npm, instansi, program_studi, pekerjaan, nama_karya, kritik_dan_saran,
    keikutsertaan_lanjutan,
    CASE WHEN len(speakers) > 0 THEN
      CASE WHEN len(speaker_vals) > 0
           THEN CAST(round_even(list_sum(speaker_vals)::DOUBLE / len(speaker_vals), 0) AS BIGINT) END
      WHEN regexp_full_match(trim(r_pemateri), '[0-9]+') THEN TRY_CAST(trim(r_pemateri) AS BIGINT) END
      AS kepuasan_terhadap_pemateri,
    CASE WHEN regexp_full_match(trim(r_manajemen), '[0-9]+') THEN TRY_CAST(trim(r_manajemen) AS BIGINT) END
      AS kepuasan_terhadap_manajemen,
    CASE WHEN regexp_full_match(trim(r_acara), '[0-9]+') THEN TRY_CAST(trim(r_acara) AS BIGINT) END
      AS kepuasan_terhadap_keseluruhan_acara,
    CASE WHEN regexp_full_match(trim(r_topik), '[0-9]+') THEN TRY_CAST(trim(r_topik) AS BIGINT) END
      AS tingkat_kemenarikan_topik,
    CASE WHEN regexp_full_match(trim(r_durasi), '[0-9]+') THEN TRY_CAST(trim(r_durasi) AS BIGINT) END
      AS kepuasan_terhadap_durasi,
    CASE WHEN regexp_full_match(trim(r_mc), '[0-9]+') THEN TRY_CAST(trim(r_mc) AS BIGINT) END AS performa_mc,
    CASE WHEN regexp_full_match(trim(r_moderator), '[0-9]+') THEN TRY_CAST(trim(r_moderator) AS BIGINT) END
      AS performa_moderator,
    list_sort(list_transform(extras, lambda e: {'key': e.name,
        'value': CASE WHEN e.pos < len(cells) THEN cells[e.pos + 1] ELSE '' END})) AS extras_entries
  FROM harmonised_text
),
enriched AS (
  SELECT *,
    CAST(timestamp AS DATE) AS date,
    CAST(year(timestamp) AS BIGINT) AS tahun_acara,
    coalesce(CASE WHEN email IS NULL THEN NULL
                  ELSE string_split(email, '@')[len(string_split(email, '@'))] END, 'NA') AS email_domain,
    CASE WHEN contains(email, 'student.unsika') THEN coalesce(
      CASE WHEN regexp_full_match(email[1:2], '[0-9]{2}') THEN 2000 + CAST(email[1:2] AS BIGINT) END,
      CASE WHEN length(split_part(email, '@', 1)) >= 5
                AND regexp_full_match(split_part(email, '@', 1)[-5:-4], '[0-9]{2}')
           THEN 2000 + CAST(split_part(email, '@', 1)[-5:-4] AS BIGINT) END) END AS tahun_angkatan_peserta
  FROM harmonised
),
masked AS (
  SELECT * REPLACE (
    CASE WHEN npm IS NULL OR npm = '' THEN 'NA'
         ELSE left(npm, 2) || repeat('*', greatest(length(npm) - 3, 0)) || right(npm, 1) END AS npm,
    CASE WHEN nama_lengkap IS NULL OR nama_lengkap = '' THEN 'NA'
         ELSE left(nama_lengkap, 1) || repeat('*', greatest(length(nama_lengkap) - 2, 0)) || right(nama_lengkap, 1)
    END AS nama_lengkap,
    CASE WHEN email IS NULL OR email = '' OR split_part(email, '@', 1) = '' THEN 'NA'
         ELSE left(split_part(email, '@', 1), 1)
              || repeat('*', greatest(length(split_part(email, '@', 1)) - 2, 0))
              || right(split_part(email, '@', 1), 1) END AS email)
  FROM enriched
),
deduped AS (
  SELECT max({'row_pos': row_pos, 'source_id': source_id, 'timestamp': timestamp}) AS keep,
    event, nama_lengkap, email, npm, instansi, program_studi, pekerjaan, nama_karya, kritik_dan_saran,
    keikutsertaan_lanjutan, kepuasan_terhadap_pemateri, kepuasan_terhadap_manajemen,
    kepuasan_terhadap_keseluruhan_acara, tingkat_kemenarikan_topik, kepuasan_terhadap_durasi, performa_mc,
    performa_moderator, extras_entries, date, tahun_acara, email_domain, tahun_angkatan_peserta
  FROM masked
  GROUP BY ALL
),
rules AS (
  SELECT field, list({'k': match_kind, 'p': pattern, 'r': replacement, 'd': email_domain}
                     ORDER BY step, rule_id) AS rs
  FROM value_rules GROUP BY field
),
clean AS (
  SELECT keep.source_id AS source_id, keep.row_pos AS row_pos, event, keep.timestamp AS timestamp, date,
    nama_lengkap, email, npm,
    array_to_string(list_transform(regexp_extract_all(
      list_reduce(coalesce((SELECT rs FROM rules WHERE field = 'instansi'), []),
        lambda v, r: CASE
          WHEN NOT (r.d IS NULL OR r.d = email_domain) THEN v
          WHEN r.k = 'replace' THEN replace(v, r.p, r.r)
          WHEN r.k = 'exact' AND v = r.p THEN r.r
          WHEN r.k = 'contains' AND contains(v, r.p) THEN r.r
          WHEN r.k = 'suffix' AND ends_with(v, r.p) THEN r.r
          WHEN r.k = 'junk' AND v = r.p THEN 'NA'
          ELSE v END,
        trim(lower(regexp_replace(instansi, '[^A-Za-z0-9]+', ' ', 'g')))),
      '(\p{L}+|\P{L}+)'), lambda x: upper(x[1]) || lower(x[2:])), '') AS instansi,
    array_to_string(list_transform(regexp_extract_all(
      list_reduce(coalesce((SELECT rs FROM rules WHERE field = 'program_studi'), []),
        lambda v, r: CASE
          WHEN NOT (r.d IS NULL OR r.d = email_domain) THEN v
          WHEN r.k = 'replace' THEN replace(v, r.p, r.r)
          WHEN r.k = 'exact' AND v = r.p THEN r.r
          WHEN r.k = 'contains' AND contains(v, r.p) THEN r.r
          WHEN r.k = 'suffix' AND ends_with(v, r.p) THEN r.r
          WHEN r.k = 'junk' AND v = r.p THEN 'NA'
          ELSE v END,
        trim(lower(regexp_replace(program_studi, '[^A-Za-z0-9]+', ' ', 'g')))),
      '(\p{L}+|\P{L}+)'), lambda x: upper(x[1]) || lower(x[2:])), '') AS program_studi,
    list_reduce(coalesce((SELECT rs FROM rules WHERE field = 'pekerjaan'), []),
      lambda v, r: CASE
        WHEN NOT (r.d IS NULL OR r.d = email_domain) THEN v
        WHEN r.k = 'replace' THEN replace(v, r.p, r.r)
        WHEN r.k = 'exact' AND v = r.p THEN r.r
        WHEN r.k = 'contains' AND contains(v, r.p) THEN r.r
        WHEN r.k = 'suffix' AND ends_with(v, r.p) THEN r.r
        WHEN r.k = 'junk' AND v = r.p THEN 'NA'
        ELSE v END,
      pekerjaan) AS pekerjaan,
    nama_karya, kritik_dan_saran, keikutsertaan_lanjutan,
    coalesce(kepuasan_terhadap_pemateri, 0) AS kepuasan_terhadap_pemateri,
    coalesce(kepuasan_terhadap_manajemen, 0) AS kepuasan_terhadap_manajemen,
    coalesce(kepuasan_terhadap_keseluruhan_acara, 0) AS kepuasan_terhadap_keseluruhan_acara,
    coalesce(tingkat_kemenarikan_topik, 0) AS tingkat_kemenarikan_topik,
    coalesce(kepuasan_terhadap_durasi, 0) AS kepuasan_terhadap_durasi,
    coalesce(performa_mc, 0) AS performa_mc,
    coalesce(performa_moderator, 0) AS performa_moderator,
    coalesce(tahun_acara, 0) AS tahun_acara, email_domain,
    coalesce(tahun_angkatan_peserta, 0) AS tahun_angkatan_peserta
  FROM deduped
),
named_clean AS (
  SELECT *,
    CASE WHEN contains(lower(event), 'talkshow silogy fest') THEN 'Talkshow Silogy Fest'
         ELSE array_to_string(list_transform(
           regexp_extract_all(event, '([\s\[\](){}/|\\<>!?@"^#$&~_,.:;*%+\-]+|[^\s\[\](){}/|\\<>!?@"^#$&~_,.:;*%+\-]+)'),
           lambda x: upper(x[1]) || lower(x[2:])), '') END AS event_name,
    CASE WHEN instansi = 'Na' THEN 'NA' ELSE instansi END AS instance_name,
    CASE WHEN program_studi = 'Na' THEN 'NA' ELSE program_studi END AS degree_program_name
  FROM clean
),
events_history AS (
  SELECT unhex(md5(d.event_name)) AS id, d.event_name, c.name AS cabinet, d.insert_date
  FROM (SELECT DISTINCT event_name, date AS insert_date, tahun_acara AS year FROM named_clean
        WHERE date IS NOT NULL) d
  JOIN cabinets c ON c.end_year = d.year
),
dim_events AS (
  SELECT h.id, h.event_name, h.cabinet, s.held_at, s.last_responded_feedback_at
  FROM events_history h
  JOIN (SELECT event_name, min(insert_date) AS held_at, max(insert_date) AS last_responded_feedback_at
        FROM events_history GROUP BY event_name) s
    ON h.event_name = s.event_name AND h.insert_date = s.held_at
),
instances_history AS (
  SELECT DISTINCT unhex(md5(instance_name)) AS id, instance_name, date AS insert_date FROM named_clean
),
degree_programs_history AS (
  SELECT DISTINCT unhex(md5(degree_program_name)) AS id, degree_program_name, date AS insert_date FROM named_clean
),
professions_history AS (
  SELECT DISTINCT unhex(md5(pekerjaan)) AS id, pekerjaan AS profession_name, date AS insert_date FROM named_clean
),
dim_instances AS (
  SELECT unhex(md5(instance_name)) AS id, instance_name, max(insert_date) AS last_modified_at
  FROM instances_history GROUP BY instance_name HAVING max(insert_date) IS NOT NULL
),
dim_degree_programs AS (
  SELECT unhex(md5(degree_program_name)) AS id, degree_program_name, max(insert_date) AS last_modified_at
  FROM degree_programs_history GROUP BY degree_program_name HAVING max(insert_date) IS NOT NULL
),
dim_professions AS (
  SELECT unhex(md5(profession_name)) AS id, profession_name, max(insert_date) AS last_modified_at
  FROM professions_history GROUP BY profession_name HAVING max(insert_date) IS NOT NULL
),
fact AS (
  SELECT DISTINCT timestamp, unhex(md5(event_name)) AS event_id, unhex(md5(instance_name)) AS instance_id,
    unhex(md5(degree_program_name)) AS degree_program_id, unhex(md5(pekerjaan)) AS profession_id,
    tahun_angkatan_peserta AS student_year, keikutsertaan_lanjutan AS revisit_expectation,
    kritik_dan_saran AS feedback_comments,
    kepuasan_terhadap_pemateri AS speaker_rates, kepuasan_terhadap_manajemen AS management_rates,
    kepuasan_terhadap_keseluruhan_acara AS overall_event_rates, kepuasan_terhadap_durasi AS duration_rates,
    tingkat_kemenarikan_topik AS topic_rates, performa_mc AS mc_rates, performa_moderator AS moderator_rates
  FROM named_clean
),
view_rows AS (
  SELECT f.timestamp, e.event_name, e.cabinet, e.held_at, i.instance_name, d.degree_program_name,
    p.profession_name, f.feedback_comments, f.revisit_expectation,
    f.speaker_rates, f.management_rates, f.overall_event_rates, f.duration_rates, f.topic_rates, f.mc_rates,
    f.moderator_rates
  FROM fact f
  JOIN dim_events e ON e.id = f.event_id
  JOIN dim_instances i ON i.id = f.instance_id
  JOIN dim_degree_programs d ON d.id = f.degree_program_id
  JOIN dim_professions p ON p.id = f.profession_id
)
